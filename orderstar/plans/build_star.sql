SELECT 'fact_order_items' AS table_name, count(*) AS row_count FROM fact
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography
UNION ALL SELECT 'dim_shipping', count(*) FROM dim_shipping
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
