SELECT CAST(date_trunc('month', order_date_key) AS DATE) AS order_month, count(*) AS rows FROM fact GROUP BY 1
