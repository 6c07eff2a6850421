SELECT *, count(*) AS copies FROM order_lines GROUP BY ALL
