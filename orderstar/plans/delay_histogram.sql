SELECT shipping_mode, shipping_delay_days, count(*) AS lines,
    count(*) / sum(count(*)) OVER (PARTITION BY shipping_mode) AS share
FROM fact_wide GROUP BY shipping_mode, shipping_delay_days
