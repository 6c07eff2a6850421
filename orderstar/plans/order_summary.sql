, order_rollup AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date, min(market) AS market,
        count(*) AS lines, sum(quantity) AS quantity, sum(sales) AS sales, sum(item_total) AS item_total,
        sum(profit_per_order) AS profit_per_order, coalesce(bool_or(late_delivery_risk = 1), false) AS any_late
    FROM staged WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT * FROM order_rollup
