, orders AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date
    FROM staged WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT customer_id, order_id, order_date,
    lag(order_date) OVER w AS previous_order_date,
    CAST(CAST(order_date AS DATE) - CAST(lag(order_date) OVER w AS DATE) AS BIGINT) AS gap_days
FROM orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
