SELECT p.category_id, CAST(date_trunc('month', f.order_date_key) AS DATE) AS order_month, count(*) AS lines,
    sum(f.quantity) AS quantity, sum(f.sales) AS sales, sum(f.item_total) AS item_total,
    sum(f.profit_per_order) AS profit_per_order
FROM fact f LEFT JOIN dim_product p ON f.product_id = p.product_id
WHERE f.order_date_key IS NOT NULL GROUP BY 1, 2
