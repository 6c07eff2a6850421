SELECT customer_segment, shipping_mode, CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS order_month,
    count(*) AS lines,
    (count(*) FILTER (WHERE late_delivery_risk = 1)) / nullif(count(late_delivery_risk), 0) AS late_rate,
    avg(shipping_days_real - shipping_days_scheduled) AS avg_delay_days
FROM staged WHERE order_date IS NOT NULL
GROUP BY 1, 2, 3
