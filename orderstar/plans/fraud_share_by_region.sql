SELECT order_region, order_type, count(*) AS lines,
    count(*) FILTER (WHERE order_status = 'SUSPECTED_FRAUD') AS fraud_lines,
    (count(*) FILTER (WHERE order_status = 'SUSPECTED_FRAUD')) / count(*) AS fraud_share
FROM staged GROUP BY order_region, order_type
