, flagged_lines AS (SELECT * FROM fact_wide WHERE late_delivery_risk IS NOT NULL),
modes AS (
    SELECT shipping_mode, (count(*) FILTER (WHERE late_delivery_risk = 1)) / count(*) AS rate
    FROM flagged_lines GROUP BY shipping_mode
)
SELECT order_region, order_country, count(*) AS lines,
    count(*) FILTER (WHERE late_delivery_risk = 1) AS late_lines, sum(rate) AS expected_late,
    (count(*) FILTER (WHERE late_delivery_risk = 1)) / nullif(sum(rate), 0) AS late_ratio
FROM flagged_lines f JOIN modes m ON f.shipping_mode IS NOT DISTINCT FROM m.shipping_mode
GROUP BY order_region, order_country
