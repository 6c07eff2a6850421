, refs AS (
    SELECT 'customer_id' AS column_name, order_item_id, CAST(customer_id AS VARCHAR) AS key_value,
        customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL) AS orphan
    FROM fact WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'product_id', order_item_id, CAST(product_id AS VARCHAR),
        product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
    FROM fact WHERE product_id IS NOT NULL
    UNION ALL SELECT 'geography_id', order_item_id, geography_id,
        geography_id NOT IN (SELECT geography_id FROM dim_geography WHERE geography_id IS NOT NULL)
    FROM fact WHERE geography_id IS NOT NULL
    UNION ALL SELECT 'shipping_id', order_item_id, shipping_id,
        shipping_id NOT IN (SELECT shipping_id FROM dim_shipping WHERE shipping_id IS NOT NULL)
    FROM fact WHERE shipping_id IS NOT NULL
)
SELECT r.rule_id, r.model, r.column_name, x.order_item_id, x.key_value
FROM check_rules r JOIN refs x ON r.test = 'relationships' AND r.model = 'fact_order_items'
    AND r.column_name = x.column_name AND x.orphan
