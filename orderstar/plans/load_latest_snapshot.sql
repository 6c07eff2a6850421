SELECT * FROM order_lines WHERE snapshot = (SELECT max(snapshot) FROM counted)
