SELECT order_item_id, count(*) AS rows, count(DISTINCT current_lines) AS distinct_rows
FROM current_lines WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
