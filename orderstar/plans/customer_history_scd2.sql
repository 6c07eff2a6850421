, ordered AS (
    SELECT customer_id, order_date, customer_first_name, customer_last_name, customer_email, customer_segment,
        customer_city, customer_state, customer_country, customer_zipcode,
        row_number() OVER w AS pos,
        lag(struct_pack(customer_first_name, customer_last_name, customer_email, customer_segment,
            customer_city, customer_state, customer_country, customer_zipcode)) OVER w AS prev
    FROM staged WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST, order_item_id ASC NULLS FIRST,
        customer_first_name ASC NULLS FIRST, customer_last_name ASC NULLS FIRST, customer_email ASC NULLS FIRST,
        customer_segment ASC NULLS FIRST, customer_city ASC NULLS FIRST, customer_state ASC NULLS FIRST,
        customer_country ASC NULLS FIRST, customer_zipcode ASC NULLS FIRST)
),
flagged_runs AS (
    SELECT *, sum(CASE WHEN pos = 1 OR prev IS DISTINCT FROM struct_pack(customer_first_name, customer_last_name,
            customer_email, customer_segment, customer_city, customer_state, customer_country, customer_zipcode)
        THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY pos) AS version
    FROM ordered
),
versions AS (
    SELECT customer_id, CAST(version AS BIGINT) AS version,
        arg_min(struct_pack(customer_first_name, customer_last_name, customer_email, customer_segment,
            customer_city, customer_state, customer_country, customer_zipcode), pos) AS a,
        min(order_date) AS valid_from
    FROM flagged_runs GROUP BY customer_id, version
)
SELECT customer_id, version, a.customer_first_name, a.customer_last_name, a.customer_email, a.customer_segment,
    a.customer_city, a.customer_state, a.customer_country, a.customer_zipcode, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current
FROM versions
