-- Reference SQL (DuckDB) for the line layers and the star, over the landed
-- tables order_lines and landings. Each query's own file continues this WITH.
WITH counted AS (
    SELECT * FROM order_lines
    WHERE snapshot IN (SELECT snapshot FROM landings WHERE complete)
),
current_lines AS (
    SELECT * EXCLUDE (newest_snapshot) FROM (
        SELECT *, max(snapshot) OVER (PARTITION BY order_item_id) AS newest_snapshot FROM counted
    ) WHERE order_item_id IS NULL OR snapshot = newest_snapshot
),
date_parts AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_date_text, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})')
             AND CAST(regexp_extract(order_date_text, '^([0-9]+)/', 1) AS INT) BETWEEN 1 AND 12
             AND CAST(regexp_extract(order_date_text, ' ([0-9]+):', 1) AS INT) <= 23
             AND CAST(regexp_extract(order_date_text, ':([0-9]+)$', 1) AS INT) <= 59
        THEN try_strptime(order_date_text, '%m/%d/%Y %H:%M') END AS parsed_order_date,
        CASE WHEN regexp_full_match(shipping_date_text, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})')
             AND CAST(regexp_extract(shipping_date_text, '^([0-9]+)/', 1) AS INT) BETWEEN 1 AND 12
             AND CAST(regexp_extract(shipping_date_text, ' ([0-9]+):', 1) AS INT) <= 23
             AND CAST(regexp_extract(shipping_date_text, ':([0-9]+)$', 1) AS INT) <= 59
        THEN try_strptime(shipping_date_text, '%m/%d/%Y %H:%M') END AS parsed_shipping_date
    FROM current_lines
),
flagged AS (
    SELECT *,
        CASE
            WHEN bad_order AND bad_shipping THEN 'both'
            WHEN bad_order THEN 'order_date'
            WHEN bad_shipping THEN 'shipping_date'
        END AS reason
    FROM (
        SELECT *,
            order_date_text IS NOT NULL AND parsed_order_date IS NULL AS bad_order,
            shipping_date_text IS NOT NULL AND parsed_shipping_date IS NULL AS bad_shipping
        FROM date_parts
    )
),
valid_lines AS (SELECT * FROM flagged WHERE reason IS NULL),
staged AS (
    SELECT order_id, order_item_id, order_customer_id,
        parsed_order_date AS order_date, parsed_shipping_date AS shipping_date,
        customer_id, customer_fname AS customer_first_name, customer_lname AS customer_last_name,
        customer_email, customer_segment, customer_city, customer_state, customer_country,
        customer_zipcode, product_card_id AS product_id, product_name, category_id,
        category_name, department_id, department_name, product_price, order_city,
        order_state, order_country, order_region, market, latitude, longitude,
        shipping_mode, order_status, days_for_shipping_real AS shipping_days_real,
        days_for_shipment_scheduled AS shipping_days_scheduled, delivery_status,
        late_delivery_risk, type AS order_type, order_item_quantity AS quantity, sales,
        order_item_discount AS discount, order_item_discount_rate AS discount_rate,
        order_item_product_price AS item_price, order_item_total AS item_total,
        benefit_per_order, order_item_profit_ratio AS profit_ratio,
        order_profit_per_order AS profit_per_order, sales_per_customer
    FROM valid_lines
),
fact_wide AS (
    SELECT order_id, order_item_id, customer_id, product_id,
        md5(order_city || '-' || order_state || '-' || order_country) AS geography_id,
        md5(shipping_mode || '-' || order_status) AS shipping_id,
        CAST(order_date AS DATE) AS order_date_key,
        CAST(shipping_date AS DATE) AS shipping_date_key,
        shipping_days_real, shipping_days_scheduled,
        shipping_days_real - shipping_days_scheduled AS shipping_delay_days,
        late_delivery_risk, delivery_status, order_type, quantity, sales, discount,
        discount_rate, item_price, item_total, benefit_per_order, profit_ratio,
        profit_per_order, sales_per_customer,
        shipping_mode, order_status, market, order_region, order_country, order_city, order_state
    FROM staged
),
fact AS (
    SELECT order_id, order_item_id, customer_id, product_id, geography_id, shipping_id,
        order_date_key, shipping_date_key, shipping_days_real, shipping_days_scheduled,
        shipping_delay_days, late_delivery_risk, delivery_status, order_type, quantity,
        sales, discount, discount_rate, item_price, item_total, benefit_per_order,
        profit_ratio, profit_per_order, sales_per_customer
    FROM fact_wide
),
dim_customer AS (
    SELECT customer_id, customer_first_name, customer_last_name, customer_email,
        customer_segment, customer_city, customer_state, customer_country, customer_zipcode
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST, order_item_id DESC NULLS LAST,
            customer_first_name DESC NULLS LAST, customer_last_name DESC NULLS LAST,
            customer_email DESC NULLS LAST, customer_segment DESC NULLS LAST,
            customer_city DESC NULLS LAST, customer_state DESC NULLS LAST,
            customer_country DESC NULLS LAST, customer_zipcode DESC NULLS LAST) AS rn
        FROM staged
    ) WHERE rn = 1
),
dim_product AS (
    SELECT product_id, product_name, category_id, category_name, department_id,
        department_name, product_price
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id ORDER BY order_date DESC NULLS LAST, order_item_id DESC NULLS LAST,
            product_name DESC NULLS LAST, category_id DESC NULLS LAST, category_name DESC NULLS LAST,
            department_id DESC NULLS LAST, department_name DESC NULLS LAST,
            product_price DESC NULLS LAST) AS rn
        FROM staged
    ) WHERE rn = 1
),
dim_geography AS (
    SELECT md5(order_city || '-' || order_state || '-' || order_country) AS geography_id,
        order_city, order_state, order_country, order_region, market,
        CAST(round(avg(CAST(latitude AS DECIMAL(28,12))), 4) AS DOUBLE) AS latitude,
        CAST(round(avg(CAST(longitude AS DECIMAL(28,12))), 4) AS DOUBLE) AS longitude
    FROM staged
    GROUP BY order_city, order_state, order_country, order_region, market
),
dim_shipping AS (
    SELECT md5(shipping_mode || '-' || order_status) AS shipping_id, shipping_mode, order_status
    FROM (SELECT DISTINCT shipping_mode, order_status FROM staged)
),
dim_date AS (
    SELECT date_key,
        CAST(year(date_key) AS BIGINT) AS year, CAST(quarter(date_key) AS BIGINT) AS quarter,
        CAST(month(date_key) AS BIGINT) AS month, monthname(date_key) AS month_name,
        CAST(day(date_key) AS BIGINT) AS day, CAST(dayofweek(date_key) AS BIGINT) AS day_of_week,
        dayname(date_key) AS day_name, CAST(weekofyear(date_key) AS BIGINT) AS week_of_year,
        dayofweek(date_key) IN (0, 6) AS is_weekend
    FROM (
        SELECT CAST(order_date AS DATE) AS date_key FROM staged
        UNION
        SELECT CAST(shipping_date AS DATE) FROM staged
    ) WHERE date_key IS NOT NULL
)
