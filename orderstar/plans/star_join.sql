SELECT f.*, c.customer_segment, p.category_name, p.department_name, g.order_region, g.market,
    s.shipping_mode, s.order_status, d.day_of_week AS order_day_of_week, d.is_weekend AS order_is_weekend
FROM fact f
LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_product p ON f.product_id = p.product_id
LEFT JOIN dim_geography g ON f.geography_id = g.geography_id
LEFT JOIN dim_shipping s ON f.shipping_id = s.shipping_id
LEFT JOIN dim_date d ON f.order_date_key = d.date_key
