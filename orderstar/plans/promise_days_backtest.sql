, timed AS (SELECT *, order_date < TIMESTAMP '2017-10-01' AS planning FROM staged WHERE order_date IS NOT NULL AND shipping_days_real IS NOT NULL),
promises AS (
    SELECT market, shipping_mode, count(*) AS planning_lines, quantile_disc(shipping_days_real, 0.8) AS promise_days
    FROM timed WHERE planning GROUP BY market, shipping_mode
)
SELECT p.market, p.shipping_mode, any_value(planning_lines) AS planning_lines, any_value(promise_days) AS promise_days,
    count(t.order_date) AS test_lines,
    (count(*) FILTER (WHERE t.shipping_days_real <= t.shipping_days_scheduled)) / nullif(count(t.shipping_days_scheduled), 0) AS kept_today,
    (count(*) FILTER (WHERE t.shipping_days_real <= promise_days)) / nullif(count(t.order_date), 0) AS kept_promise
FROM promises p LEFT JOIN (SELECT * FROM timed WHERE NOT planning) t
    ON t.market IS NOT DISTINCT FROM p.market AND t.shipping_mode IS NOT DISTINCT FROM p.shipping_mode
GROUP BY p.market, p.shipping_mode
