, nulls AS (
    SELECT 'fact_order_items' AS model, 'order_item_id' AS column_name, count(*) FILTER (WHERE order_item_id IS NULL) AS n FROM fact
    UNION ALL SELECT 'fact_order_items', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM fact
    UNION ALL SELECT 'fact_order_items', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM fact
    UNION ALL SELECT 'fact_order_items', 'geography_id', count(*) FILTER (WHERE geography_id IS NULL) FROM fact
    UNION ALL SELECT 'fact_order_items', 'shipping_id', count(*) FILTER (WHERE shipping_id IS NULL) FROM fact
    UNION ALL SELECT 'fact_order_items', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM fact
    UNION ALL SELECT 'fact_order_items', 'sales', count(*) FILTER (WHERE sales IS NULL) FROM fact
    UNION ALL SELECT 'dim_customer', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM dim_customer
    UNION ALL SELECT 'dim_product', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM dim_product
    UNION ALL SELECT 'dim_geography', 'geography_id', count(*) FILTER (WHERE geography_id IS NULL) FROM dim_geography
    UNION ALL SELECT 'dim_shipping', 'shipping_id', count(*) FILTER (WHERE shipping_id IS NULL) FROM dim_shipping
    UNION ALL SELECT 'dim_date', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM dim_date
),
dupes AS (
    SELECT 'dim_customer' AS model, 'customer_id' AS column_name, count(*) AS n FROM (
        SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_product', 'product_id', count(*) FROM (
        SELECT product_id FROM dim_product WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_geography', 'geography_id', count(*) FROM (
        SELECT geography_id FROM dim_geography WHERE geography_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_shipping', 'shipping_id', count(*) FROM (
        SELECT shipping_id FROM dim_shipping WHERE shipping_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_date', 'date_key', count(*) FROM (
        SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
),
orphans AS (
    SELECT 'fact_order_items' AS model, 'customer_id' AS column_name, count(*) AS n FROM fact
        WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'fact_order_items', 'product_id', count(*) FROM fact
        WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'fact_order_items', 'geography_id', count(*) FROM fact
        WHERE geography_id IS NOT NULL AND geography_id NOT IN (SELECT geography_id FROM dim_geography WHERE geography_id IS NOT NULL)
    UNION ALL SELECT 'fact_order_items', 'shipping_id', count(*) FROM fact
        WHERE shipping_id IS NOT NULL AND shipping_id NOT IN (SELECT shipping_id FROM dim_shipping WHERE shipping_id IS NOT NULL)
),
counts AS (
    SELECT r.rule_id, r.model, r.column_name, r.test,
        CASE r.test WHEN 'not_null' THEN n.n WHEN 'unique' THEN d.n ELSE o.n END AS failures
    FROM check_rules r
    LEFT JOIN nulls n ON r.test = 'not_null' AND n.model = r.model AND n.column_name = r.column_name
    LEFT JOIN dupes d ON r.test = 'unique' AND d.model = r.model AND d.column_name = r.column_name
    LEFT JOIN orphans o ON r.test = 'relationships' AND o.model = r.model AND o.column_name = r.column_name
)
SELECT rule_id, model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM counts
