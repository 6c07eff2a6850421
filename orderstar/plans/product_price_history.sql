, ordered AS (
    SELECT product_id, order_date, product_price,
        row_number() OVER w AS pos, lag(product_price) OVER w AS prev
    FROM staged WHERE product_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW w AS (PARTITION BY product_id ORDER BY order_date ASC NULLS FIRST, order_item_id ASC NULLS FIRST,
        product_price ASC NULLS FIRST)
),
flagged_runs AS (
    SELECT *, sum(CASE WHEN pos = 1 OR prev IS DISTINCT FROM product_price THEN 1 ELSE 0 END)
        OVER (PARTITION BY product_id ORDER BY pos) AS version
    FROM ordered
),
versions AS (
    SELECT product_id, CAST(version AS BIGINT) AS version, arg_min(product_price, pos) AS product_price,
        min(order_date) AS valid_from, count(*) AS lines
    FROM flagged_runs GROUP BY product_id, version
)
SELECT product_id, version, product_price, valid_from,
    lead(valid_from) OVER (PARTITION BY product_id ORDER BY version) AS valid_to,
    lead(valid_from) OVER (PARTITION BY product_id ORDER BY version) IS NULL AS is_current, lines
FROM versions
