, daily AS (
    SELECT shipping_mode, order_date_key AS day, count(*) AS lines,
        (count(*) FILTER (WHERE late_delivery_risk = 1)) / count(*) AS late_rate
    FROM fact_wide WHERE order_date_key IS NOT NULL AND late_delivery_risk IS NOT NULL GROUP BY ALL
),
scored AS (
    SELECT a.shipping_mode, a.day, a.lines, a.late_rate, avg(b.late_rate) AS baseline_mean,
        stddev_pop(b.late_rate) AS baseline_std, count(b.late_rate) AS days
    FROM daily a JOIN daily b ON a.shipping_mode IS NOT DISTINCT FROM b.shipping_mode
        AND b.day BETWEEN a.day - INTERVAL 28 DAY AND a.day - INTERVAL 1 DAY
    GROUP BY a.shipping_mode, a.day, a.lines, a.late_rate
)
SELECT shipping_mode, day, lines, late_rate, baseline_mean, baseline_std FROM scored
WHERE days >= 7 AND late_rate > baseline_mean + 3 * baseline_std
