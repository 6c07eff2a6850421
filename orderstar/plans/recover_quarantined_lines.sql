, held AS (SELECT order_item_id, order_date_text, shipping_date_text FROM flagged WHERE reason IS NOT NULL),
texts AS (SELECT order_date_text AS date_text FROM held UNION SELECT shipping_date_text FROM held),
readings AS (
    SELECT date_text, CASE
        WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5]?[0-9]')
        THEN coalesce(
            CASE WHEN regexp_matches(date_text, '^(0?[1-9]|1[0-2])/') THEN try_strptime(date_text, '%m/%d/%Y %H:%M') END,
            CASE WHEN regexp_matches(date_text, '^[0-9]+/(0?[1-9]|1[0-2])/') THEN try_strptime(date_text, '%d/%m/%Y %H:%M') END)
        WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN date_trunc('minute', try_strptime(date_text, '%Y-%m-%d %H:%M:%S'))
    END AS reading
    FROM texts WHERE date_text IS NOT NULL
)
SELECT order_item_id, o.reading AS order_date, s.reading AS shipping_date,
    (order_date_text IS NULL OR o.reading IS NOT NULL) AND (shipping_date_text IS NULL OR s.reading IS NOT NULL) AS recovered
FROM held LEFT JOIN readings o ON order_date_text = o.date_text LEFT JOIN readings s ON shipping_date_text = s.date_text
