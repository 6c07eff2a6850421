SELECT * FROM order_lines WHERE snapshot = (SELECT max(snapshot) FROM counted)
ORDER BY order_item_id ASC NULLS LAST, COLUMNS(* EXCLUDE (order_item_id)) ASC NULLS LAST
LIMIT 3
