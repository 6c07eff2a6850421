SELECT d.year, d.month, d.is_weekend, count(*) AS lines,
    (count(*) FILTER (WHERE f.late_delivery_risk = 1)) / nullif(count(f.late_delivery_risk), 0) AS late_rate,
    count(*) FILTER (WHERE f.delivery_status = 'Advance shipping') AS advance_lines,
    count(*) FILTER (WHERE f.delivery_status = 'Late delivery') AS late_status_lines,
    count(*) FILTER (WHERE f.delivery_status = 'Shipping on time') AS on_time_lines,
    count(*) FILTER (WHERE f.delivery_status = 'Shipping canceled') AS canceled_lines
FROM fact f JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY d.year, d.month, d.is_weekend
