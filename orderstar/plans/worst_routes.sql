, routes AS (
    SELECT order_region, order_country, shipping_mode, count(*) AS lines,
        count(*) FILTER (WHERE late_delivery_risk = 1) AS late_lines,
        (count(*) FILTER (WHERE late_delivery_risk = 1)) / nullif(count(late_delivery_risk), 0) AS late_rate
    FROM fact_wide GROUP BY order_region, order_country, shipping_mode
    HAVING count(*) >= 30
)
SELECT row_number() OVER (ORDER BY late_rate DESC NULLS LAST, lines DESC, order_region ASC NULLS LAST,
        order_country ASC NULLS LAST, shipping_mode ASC NULLS LAST) AS rank,
    order_region, order_country, shipping_mode, lines, late_lines, late_rate
FROM routes
ORDER BY rank LIMIT 10
