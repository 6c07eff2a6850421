SELECT CAST(3 - (grouping(market) + grouping(order_region) + grouping(shipping_mode)) AS BIGINT) AS level,
    market, order_region, shipping_mode, count(*) AS lines,
    count(*) FILTER (WHERE late_delivery_risk = 1) AS late_lines,
    (count(*) FILTER (WHERE late_delivery_risk = 1)) / nullif(count(late_delivery_risk), 0) AS late_rate
FROM fact_wide GROUP BY ROLLUP (market, order_region, shipping_mode)
