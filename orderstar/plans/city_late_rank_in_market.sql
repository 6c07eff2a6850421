, cities AS (
    SELECT market, order_city, order_state, order_country, count(*) AS lines,
        (count(*) FILTER (WHERE late_delivery_risk = 1)) / nullif(count(late_delivery_risk), 0) AS late_rate
    FROM fact_wide GROUP BY ALL HAVING count(*) >= 20
)
SELECT *, dense_rank() OVER (PARTITION BY market ORDER BY late_rate DESC NULLS LAST) AS rank FROM cities
