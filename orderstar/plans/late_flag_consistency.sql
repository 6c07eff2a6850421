SELECT order_item_id, shipping_days_real, shipping_days_scheduled, delivery_status, late_delivery_risk,
    CAST(shipping_days_real > shipping_days_scheduled AND delivery_status <> 'Shipping canceled' AS BIGINT) AS expected_flag
FROM staged
WHERE late_delivery_risk IS NOT NULL AND shipping_days_real IS NOT NULL
    AND shipping_days_scheduled IS NOT NULL AND delivery_status IS NOT NULL
    AND late_delivery_risk <> CAST(shipping_days_real > shipping_days_scheduled AND delivery_status <> 'Shipping canceled' AS BIGINT)
