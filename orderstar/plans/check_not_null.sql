SELECT r.rule_id, r.model, r.column_name, f.order_item_id
FROM check_rules r JOIN fact f ON r.model = 'fact_order_items' AND r.test = 'not_null' AND (
    (r.column_name = 'order_item_id' AND f.order_item_id IS NULL) OR
    (r.column_name = 'customer_id' AND f.customer_id IS NULL) OR
    (r.column_name = 'product_id' AND f.product_id IS NULL) OR
    (r.column_name = 'geography_id' AND f.geography_id IS NULL) OR
    (r.column_name = 'shipping_id' AND f.shipping_id IS NULL) OR
    (r.column_name = 'quantity' AND f.quantity IS NULL) OR
    (r.column_name = 'sales' AND f.sales IS NULL))
UNION ALL
SELECT r.rule_id, r.model, r.column_name, NULL FROM check_rules r JOIN dim_customer d
    ON r.model = 'dim_customer' AND r.test = 'not_null' AND r.column_name = 'customer_id' AND d.customer_id IS NULL
UNION ALL
SELECT r.rule_id, r.model, r.column_name, NULL FROM check_rules r JOIN dim_product d
    ON r.model = 'dim_product' AND r.test = 'not_null' AND r.column_name = 'product_id' AND d.product_id IS NULL
UNION ALL
SELECT r.rule_id, r.model, r.column_name, NULL FROM check_rules r JOIN dim_geography d
    ON r.model = 'dim_geography' AND r.test = 'not_null' AND r.column_name = 'geography_id' AND d.geography_id IS NULL
UNION ALL
SELECT r.rule_id, r.model, r.column_name, NULL FROM check_rules r JOIN dim_shipping d
    ON r.model = 'dim_shipping' AND r.test = 'not_null' AND r.column_name = 'shipping_id' AND d.shipping_id IS NULL
UNION ALL
SELECT r.rule_id, r.model, r.column_name, NULL FROM check_rules r JOIN dim_date d
    ON r.model = 'dim_date' AND r.test = 'not_null' AND r.column_name = 'date_key' AND d.date_key IS NULL
