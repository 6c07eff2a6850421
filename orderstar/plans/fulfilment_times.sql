, held AS (
    SELECT order_item_id, snapshot, max(order_status) AS status, max(c.market) AS market, any_value(l.landed_at) AS seen
    FROM counted c JOIN landings l USING (snapshot) WHERE order_item_id IS NOT NULL GROUP BY order_item_id, snapshot
),
starts AS (
    SELECT * FROM held
    WINDOW line AS (PARTITION BY order_item_id ORDER BY snapshot)
    QUALIFY row_number() OVER line = 1 OR status IS DISTINCT FROM lag(status) OVER line
),
moves AS (
    SELECT market, lag(status) OVER line AS from_status, status AS to_status,
        date_diff('microsecond', lag(seen) OVER line, seen) / 86400e6 AS days
    FROM starts
    WINDOW line AS (PARTITION BY order_item_id ORDER BY snapshot)
    QUALIFY row_number() OVER line > 1
)
SELECT market, from_status, to_status, count(*) AS moves, avg(days) AS avg_days, median(days) AS median_days, max(days) AS max_days
FROM moves GROUP BY market, from_status, to_status
