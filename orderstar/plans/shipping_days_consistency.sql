SELECT order_item_id, order_date, shipping_date, shipping_days_real,
    CAST(CAST(shipping_date AS DATE) - CAST(order_date AS DATE) AS BIGINT) AS span_days
FROM staged
WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL AND shipping_days_real IS NOT NULL
    AND CAST(shipping_date AS DATE) - CAST(order_date AS DATE) <> shipping_days_real
