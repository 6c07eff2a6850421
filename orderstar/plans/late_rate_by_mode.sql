SELECT shipping_mode, count(*) AS lines,
    count(*) FILTER (WHERE late_delivery_risk = 1) AS late_lines,
    (count(*) FILTER (WHERE late_delivery_risk = 1)) / nullif(count(late_delivery_risk), 0) AS late_rate,
    (count(*) FILTER (WHERE late_delivery_risk = 0)) / nullif(count(late_delivery_risk), 0) AS on_time_rate,
    avg(shipping_days_scheduled) AS avg_scheduled_days, avg(shipping_days_real) AS avg_real_days
FROM fact_wide GROUP BY shipping_mode
