SELECT shipping_mode, count(*) AS lines, avg(shipping_delay_days) AS avg_delay_days,
    count(*) FILTER (WHERE late_delivery_risk = 1) AS late_lines
FROM fact_wide WHERE market = 'Europe' GROUP BY shipping_mode
