, rows_by AS (
    SELECT DISTINCT * EXCLUDE (landed_at) FROM counted WHERE order_item_id IS NOT NULL
),
pairs AS (
    SELECT DISTINCT snapshot, order_item_id FROM rows_by
),
linked AS (
    SELECT snapshot, order_item_id,
        lag(snapshot) OVER (PARTITION BY order_item_id ORDER BY snapshot) AS previous
    FROM pairs
),
differences AS (
    SELECT l.snapshot, l.order_item_id, count(*) AS n FROM linked l
    JOIN (
        (SELECT * FROM rows_by) a
    ) ON a.order_item_id = l.order_item_id AND (a.snapshot = l.snapshot OR a.snapshot = l.previous)
    WHERE l.previous IS NOT NULL
    GROUP BY l.snapshot, l.order_item_id
)
SELECT l.snapshot, l.order_item_id,
    CASE WHEN l.previous IS NULL THEN 'new'
         WHEN (SELECT count(*) FROM (
                 (SELECT * EXCLUDE (snapshot) FROM rows_by b WHERE b.order_item_id = l.order_item_id AND b.snapshot = l.snapshot
                  EXCEPT
                  SELECT * EXCLUDE (snapshot) FROM rows_by b WHERE b.order_item_id = l.order_item_id AND b.snapshot = l.previous)
                 UNION ALL
                 (SELECT * EXCLUDE (snapshot) FROM rows_by b WHERE b.order_item_id = l.order_item_id AND b.snapshot = l.previous
                  EXCEPT
                  SELECT * EXCLUDE (snapshot) FROM rows_by b WHERE b.order_item_id = l.order_item_id AND b.snapshot = l.snapshot))) = 0
         THEN 'same' ELSE 'changed' END AS change_type
FROM linked l
