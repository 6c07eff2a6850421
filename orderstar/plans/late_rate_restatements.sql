, dated AS (
    SELECT order_item_id, c.snapshot, late_delivery_risk, CAST(date_trunc('month', l.landed_at) AS DATE) AS since,
        CASE WHEN regexp_full_match(order_date_text, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})')
            AND CAST(regexp_extract(order_date_text, '^([0-9]+)/', 1) AS INT) BETWEEN 1 AND 12
            AND CAST(regexp_extract(order_date_text, ' ([0-9]+):', 1) AS INT) <= 23 AND CAST(regexp_extract(order_date_text, ':([0-9]+)$', 1) AS INT) <= 59
        THEN try_strptime(order_date_text, '%m/%d/%Y %H:%M') END AS ordered,
        shipping_date_text IS NULL OR (CASE WHEN regexp_full_match(shipping_date_text, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})')
            AND CAST(regexp_extract(shipping_date_text, '^([0-9]+)/', 1) AS INT) BETWEEN 1 AND 12
            AND CAST(regexp_extract(shipping_date_text, ' ([0-9]+):', 1) AS INT) <= 23 AND CAST(regexp_extract(shipping_date_text, ':([0-9]+)$', 1) AS INT) <= 59
        THEN try_strptime(shipping_date_text, '%m/%d/%Y %H:%M') END) IS NOT NULL AS ships
    FROM counted c JOIN landings l USING (snapshot)
),
known AS (
    SELECT as_of_month, dated.* FROM (SELECT DISTINCT since AS as_of_month FROM dated) JOIN dated ON since <= as_of_month
    QUALIFY order_item_id IS NULL OR snapshot = max(snapshot) OVER (PARTITION BY as_of_month, order_item_id)
),
rates AS (
    SELECT as_of_month, CAST(date_trunc('month', ordered) AS DATE) AS order_month, count(*) AS lines,
        count(*) FILTER (WHERE late_delivery_risk = 1) AS late_lines,
        (count(*) FILTER (WHERE late_delivery_risk = 1)) / nullif(count(late_delivery_risk), 0) AS late_rate
    FROM known WHERE ordered IS NOT NULL AND ships GROUP BY ALL
)
SELECT *, late_rate - lag(late_rate) OVER (PARTITION BY order_month ORDER BY as_of_month) AS change FROM rates
