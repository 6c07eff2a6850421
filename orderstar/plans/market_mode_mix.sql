SELECT market, shipping_mode, count(*) AS lines,
    count(*) / sum(count(*)) OVER (PARTITION BY market) AS share,
    (count(*) FILTER (WHERE late_delivery_risk = 1)) / nullif(count(late_delivery_risk), 0) AS late_rate
FROM staged GROUP BY market, shipping_mode
