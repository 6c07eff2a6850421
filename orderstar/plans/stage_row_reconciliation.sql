SELECT 'landed' AS stage, count(*) AS rows FROM order_lines
UNION ALL SELECT 'complete', count(*) FROM counted
UNION ALL SELECT 'current', count(*) FROM current_lines
UNION ALL SELECT 'quarantined', count(*) FROM flagged WHERE reason IS NOT NULL
UNION ALL SELECT 'valid', count(*) FROM valid_lines
UNION ALL SELECT 'staged', count(*) FROM staged
UNION ALL SELECT 'fact', count(*) FROM fact
