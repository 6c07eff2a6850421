-- STANDALONE reference SQL (DuckDB) over the landing log.
WITH days AS (
    SELECT CAST(unnest(generate_series(CAST(min(landed_at) AS DATE), CAST(max(landed_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
    FROM landings
),
daily AS (
    SELECT CAST(landed_at AS DATE) AS day, count(*) AS attempts, count(*) FILTER (WHERE complete) AS completed,
        max(snapshot) AS last_snapshot
    FROM landings GROUP BY 1
)
SELECT d.day, coalesce(x.attempts, 0) AS attempts, coalesce(x.completed, 0) AS completed, x.last_snapshot
FROM days d LEFT JOIN daily x USING (day)
WHERE coalesce(x.completed, 0) = 0 OR x.attempts > x.completed
