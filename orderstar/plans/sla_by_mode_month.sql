SELECT shipping_mode, CAST(date_trunc('month', order_date_key) AS DATE) AS order_month, count(*) AS lines,
    (count(*) FILTER (WHERE late_delivery_risk = 1)) / nullif(count(late_delivery_risk), 0) AS late_rate,
    avg(shipping_delay_days) AS avg_delay_days
FROM fact_wide WHERE order_date_key IS NOT NULL GROUP BY ALL
