-- Reference SQL (DuckDB) for the alerts over order_lines and landings, all landings at once.
WITH arrivals AS (
    SELECT snapshot, landed_at FROM landings WHERE complete AND snapshot IN (SELECT snapshot FROM order_lines)
),
statuses AS (
    SELECT order_item_id, snapshot, max(order_status) AS order_status
    FROM order_lines SEMI JOIN arrivals USING (snapshot)
    WHERE order_item_id IS NOT NULL GROUP BY order_item_id, snapshot
),
changes AS (
    SELECT *, lead(snapshot) OVER (PARTITION BY order_item_id ORDER BY snapshot) AS ended
    FROM (SELECT *, lag(order_status) OVER (PARTITION BY order_item_id ORDER BY snapshot) AS earlier FROM statuses)
    WHERE order_status IS DISTINCT FROM earlier
),
deadlines AS (
    SELECT a.snapshot, min(b.snapshot) AS alert_snapshot
    FROM arrivals a JOIN arrivals b ON b.snapshot > a.snapshot AND b.landed_at > a.landed_at + INTERVAL 14 DAY
    GROUP BY a.snapshot
)
SELECT order_item_id, order_status, snapshot AS since_snapshot, alert_snapshot
FROM changes JOIN deadlines USING (snapshot)
WHERE order_status IN ('PENDING', 'PENDING_PAYMENT', 'PROCESSING', 'ON_HOLD', 'PAYMENT_REVIEW')
    AND (ended IS NULL OR ended > alert_snapshot)
