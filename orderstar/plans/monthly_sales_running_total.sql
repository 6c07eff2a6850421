, monthly AS (
    SELECT market, CAST(date_trunc('month', order_date_key) AS DATE) AS order_month, sum(item_total) AS sales
    FROM fact_wide WHERE order_date_key IS NOT NULL GROUP BY 1, 2
)
SELECT market, order_month, sales,
    sum(sales) OVER (PARTITION BY market ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sales,
    CASE WHEN lag(order_month) OVER w = order_month - INTERVAL 1 MONTH AND lag(sales) OVER w <> 0
         THEN sales / lag(sales) OVER w - 1 END AS growth
FROM monthly WINDOW w AS (PARTITION BY market ORDER BY order_month)
