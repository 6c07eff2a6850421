, keyed AS (
    SELECT 'dim_customer' AS model, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value FROM dim_customer
    UNION ALL SELECT 'dim_product', 'product_id', CAST(product_id AS VARCHAR) FROM dim_product
    UNION ALL SELECT 'dim_geography', 'geography_id', geography_id FROM dim_geography
    UNION ALL SELECT 'dim_shipping', 'shipping_id', shipping_id FROM dim_shipping
    UNION ALL SELECT 'dim_date', 'date_key', strftime(date_key, '%Y-%m-%d') FROM dim_date
)
SELECT r.rule_id, r.model, r.column_name, k.value, count(*) AS n_records
FROM check_rules r JOIN keyed k ON r.test = 'unique' AND r.model = k.model AND r.column_name = k.column_name
WHERE k.value IS NOT NULL
GROUP BY r.rule_id, r.model, r.column_name, k.value HAVING count(*) > 1
