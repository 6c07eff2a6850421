, orders AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date
    FROM staged WHERE order_id IS NOT NULL GROUP BY order_id
),
active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT c.cohort, CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort) * 12 + month(c.cohort)) AS BIGINT) AS months_since,
    any_value(s.cohort_size) AS cohort_size, count(*) AS active, count(*) / any_value(s.cohort_size) AS retention
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort)
GROUP BY 1, 2
