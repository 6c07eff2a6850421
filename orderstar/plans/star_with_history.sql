, by_customer AS (
    SELECT *, row_number() OVER w AS customer_pos, struct_pack(customer_first_name, customer_last_name, customer_email,
            customer_segment, customer_city, customer_state, customer_country, customer_zipcode) AS attributes,
        lag(attributes) OVER w AS earlier
    FROM staged
    WINDOW w AS (PARTITION BY customer_id, order_date IS NULL ORDER BY order_date, order_item_id NULLS FIRST,
        customer_first_name NULLS FIRST, customer_last_name NULLS FIRST, customer_email NULLS FIRST,
        customer_segment NULLS FIRST, customer_city NULLS FIRST, customer_state NULLS FIRST,
        customer_country NULLS FIRST, customer_zipcode NULLS FIRST)
),
customer_numbered AS (
    SELECT *, sum(CASE WHEN customer_pos = 1 OR earlier IS DISTINCT FROM attributes THEN 1 ELSE 0 END)
        OVER (PARTITION BY customer_id, order_date IS NULL ORDER BY customer_pos) AS customer_run
    FROM by_customer
),
by_product AS (
    SELECT *, row_number() OVER w AS product_pos, lag(product_price) OVER w AS earlier_price
    FROM customer_numbered
    WINDOW w AS (PARTITION BY product_id, order_date IS NULL ORDER BY order_date, order_item_id NULLS FIRST, product_price NULLS FIRST)
),
product_numbered AS (
    SELECT *, sum(CASE WHEN product_pos = 1 OR earlier_price IS DISTINCT FROM product_price THEN 1 ELSE 0 END)
        OVER (PARTITION BY product_id, order_date IS NULL ORDER BY product_pos) AS product_run
    FROM by_product
)
SELECT order_item_id, customer_id,
    CASE WHEN customer_id IS NOT NULL AND order_date IS NOT NULL THEN CAST(customer_run AS BIGINT) END AS customer_version,
    product_id,
    CASE WHEN product_id IS NOT NULL AND order_date IS NOT NULL THEN CAST(product_run AS BIGINT) END AS product_version
FROM product_numbered
