, per_snapshot AS (
    SELECT order_item_id, snapshot, max(order_status) AS status FROM counted
    WHERE order_item_id IS NOT NULL GROUP BY ALL
),
variants AS (
    SELECT order_item_id, count(*) > 1 AS changed FROM (
        SELECT DISTINCT * EXCLUDE (snapshot, landed_at) FROM counted WHERE order_item_id IS NOT NULL
    ) GROUP BY order_item_id
)
SELECT p.order_item_id, count(*) AS snapshots, min(p.snapshot) AS first_snapshot, max(p.snapshot) AS last_snapshot,
    first(p.status ORDER BY p.snapshot) AS first_status, last(p.status ORDER BY p.snapshot) AS last_status,
    any_value(v.changed) AS changed
FROM per_snapshot p JOIN variants v USING (order_item_id)
GROUP BY p.order_item_id
