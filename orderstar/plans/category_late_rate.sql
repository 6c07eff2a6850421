SELECT p.department_name, p.category_name, count(*) AS lines,
    (count(*) FILTER (WHERE f.late_delivery_risk = 1)) / nullif(count(f.late_delivery_risk), 0) AS late_rate,
    avg(f.shipping_delay_days) AS avg_delay_days
FROM fact f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.department_name, p.category_name
