, per_mode AS (
    SELECT order_region, order_country, shipping_mode, count(*) AS lines,
        count(*) FILTER (WHERE late_delivery_risk = 1) AS late_lines,
        (count(*) FILTER (WHERE late_delivery_risk = 1)) / count(*) AS late_rate
    FROM fact_wide WHERE late_delivery_risk IS NOT NULL
    GROUP BY order_region, order_country, shipping_mode
),
ranked AS (
    SELECT *,
        sum(lines) OVER (PARTITION BY order_region, order_country) AS route_lines,
        sum(late_lines) OVER (PARTITION BY order_region, order_country) AS route_late_lines,
        row_number() OVER (PARTITION BY order_region, order_country
            ORDER BY (lines < 30) ASC, late_rate ASC, lines DESC, shipping_mode ASC NULLS LAST) AS pick
    FROM per_mode
)
SELECT order_region, order_country, shipping_mode AS best_mode, late_rate AS best_late_rate,
    CAST(route_lines AS BIGINT) AS lines, CAST(route_late_lines AS BIGINT) AS late_lines,
    route_late_lines - route_lines * late_rate AS late_lines_avoidable
FROM ranked WHERE pick = 1 AND lines >= 30
