, dated AS (
    SELECT CAST(order_date AS DATE) AS ordered, CAST(shipping_date AS DATE) AS shipped, late_delivery_risk
    FROM staged WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL
),
days AS (
    SELECT CAST(unnest(generate_series(min(ordered), max(ordered), INTERVAL 1 DAY)) AS DATE) AS day FROM dated
)
SELECT d.day,
    count(x.ordered) AS open_lines,
    count(x.ordered) FILTER (WHERE x.late_delivery_risk = 1) AS open_late_lines
FROM days d LEFT JOIN dated x ON x.ordered <= d.day AND x.shipped > d.day
GROUP BY d.day
