SELECT customer_id, count(*) AS lines,
    count(*) FILTER (WHERE late_delivery_risk = 1) AS late_lines,
    (count(*) FILTER (WHERE late_delivery_risk = 1)) / nullif(count(late_delivery_risk), 0) AS late_share,
    sum(sales) AS sales,
    row_number() OVER (ORDER BY count(*) FILTER (WHERE late_delivery_risk = 1) DESC, customer_id ASC NULLS LAST) AS rank
FROM fact GROUP BY customer_id
