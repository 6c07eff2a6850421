, orders AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date, sum(item_total) AS item_total
    FROM staged WHERE order_id IS NOT NULL GROUP BY order_id
),
per_customer AS (
    SELECT customer_id,
        CAST((SELECT max(CAST(order_date AS DATE)) FROM orders WHERE customer_id IS NOT NULL) - max(CAST(order_date AS DATE)) AS BIGINT) AS recency_days,
        count(*) AS orders, sum(coalesce(item_total, 0)) AS monetary
    FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id
),
ranked AS (
    SELECT *,
        CASE WHEN recency_days IS NOT NULL THEN rank() OVER (ORDER BY recency_days DESC NULLS LAST) END AS r,
        rank() OVER (ORDER BY orders) AS f, rank() OVER (ORDER BY monetary) AS m,
        count(recency_days) OVER () AS n_r, count(*) OVER () AS n
    FROM per_customer
)
SELECT customer_id, recency_days, orders, CAST(monetary AS DOUBLE) AS monetary,
    CAST(1 + floor(5 * (r - 1) / n_r) AS BIGINT) AS r_score,
    CAST(1 + floor(5 * (f - 1) / n) AS BIGINT) AS f_score,
    CAST(1 + floor(5 * (m - 1) / n) AS BIGINT) AS m_score
FROM ranked
