SELECT snapshot, count(*) AS lines, row_number() OVER (ORDER BY snapshot) AS position
FROM counted GROUP BY snapshot
