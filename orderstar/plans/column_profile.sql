-- STANDALONE reference SQL (DuckDB): one row per landed column.
SELECT 'type' AS column_name, count(*) AS rows, count(*) - count(type) AS nulls, count(DISTINCT type) AS distinct_values FROM order_lines
UNION ALL SELECT 'days_for_shipping_real' AS column_name, count(*) AS rows, count(*) - count(days_for_shipping_real) AS nulls, count(DISTINCT days_for_shipping_real) AS distinct_values FROM order_lines
UNION ALL SELECT 'days_for_shipment_scheduled' AS column_name, count(*) AS rows, count(*) - count(days_for_shipment_scheduled) AS nulls, count(DISTINCT days_for_shipment_scheduled) AS distinct_values FROM order_lines
UNION ALL SELECT 'benefit_per_order' AS column_name, count(*) AS rows, count(*) - count(benefit_per_order) AS nulls, count(DISTINCT benefit_per_order) AS distinct_values FROM order_lines
UNION ALL SELECT 'sales_per_customer' AS column_name, count(*) AS rows, count(*) - count(sales_per_customer) AS nulls, count(DISTINCT sales_per_customer) AS distinct_values FROM order_lines
UNION ALL SELECT 'delivery_status' AS column_name, count(*) AS rows, count(*) - count(delivery_status) AS nulls, count(DISTINCT delivery_status) AS distinct_values FROM order_lines
UNION ALL SELECT 'late_delivery_risk' AS column_name, count(*) AS rows, count(*) - count(late_delivery_risk) AS nulls, count(DISTINCT late_delivery_risk) AS distinct_values FROM order_lines
UNION ALL SELECT 'category_id' AS column_name, count(*) AS rows, count(*) - count(category_id) AS nulls, count(DISTINCT category_id) AS distinct_values FROM order_lines
UNION ALL SELECT 'category_name' AS column_name, count(*) AS rows, count(*) - count(category_name) AS nulls, count(DISTINCT category_name) AS distinct_values FROM order_lines
UNION ALL SELECT 'customer_city' AS column_name, count(*) AS rows, count(*) - count(customer_city) AS nulls, count(DISTINCT customer_city) AS distinct_values FROM order_lines
UNION ALL SELECT 'customer_country' AS column_name, count(*) AS rows, count(*) - count(customer_country) AS nulls, count(DISTINCT customer_country) AS distinct_values FROM order_lines
UNION ALL SELECT 'customer_email' AS column_name, count(*) AS rows, count(*) - count(customer_email) AS nulls, count(DISTINCT customer_email) AS distinct_values FROM order_lines
UNION ALL SELECT 'customer_fname' AS column_name, count(*) AS rows, count(*) - count(customer_fname) AS nulls, count(DISTINCT customer_fname) AS distinct_values FROM order_lines
UNION ALL SELECT 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls, count(DISTINCT customer_id) AS distinct_values FROM order_lines
UNION ALL SELECT 'customer_lname' AS column_name, count(*) AS rows, count(*) - count(customer_lname) AS nulls, count(DISTINCT customer_lname) AS distinct_values FROM order_lines
UNION ALL SELECT 'customer_password' AS column_name, count(*) AS rows, count(*) - count(customer_password) AS nulls, count(DISTINCT customer_password) AS distinct_values FROM order_lines
UNION ALL SELECT 'customer_segment' AS column_name, count(*) AS rows, count(*) - count(customer_segment) AS nulls, count(DISTINCT customer_segment) AS distinct_values FROM order_lines
UNION ALL SELECT 'customer_state' AS column_name, count(*) AS rows, count(*) - count(customer_state) AS nulls, count(DISTINCT customer_state) AS distinct_values FROM order_lines
UNION ALL SELECT 'customer_street' AS column_name, count(*) AS rows, count(*) - count(customer_street) AS nulls, count(DISTINCT customer_street) AS distinct_values FROM order_lines
UNION ALL SELECT 'customer_zipcode' AS column_name, count(*) AS rows, count(*) - count(customer_zipcode) AS nulls, count(DISTINCT customer_zipcode) AS distinct_values FROM order_lines
UNION ALL SELECT 'department_id' AS column_name, count(*) AS rows, count(*) - count(department_id) AS nulls, count(DISTINCT department_id) AS distinct_values FROM order_lines
UNION ALL SELECT 'department_name' AS column_name, count(*) AS rows, count(*) - count(department_name) AS nulls, count(DISTINCT department_name) AS distinct_values FROM order_lines
UNION ALL SELECT 'latitude' AS column_name, count(*) AS rows, count(*) - count(latitude) AS nulls, count(DISTINCT latitude) AS distinct_values FROM order_lines
UNION ALL SELECT 'longitude' AS column_name, count(*) AS rows, count(*) - count(longitude) AS nulls, count(DISTINCT longitude) AS distinct_values FROM order_lines
UNION ALL SELECT 'market' AS column_name, count(*) AS rows, count(*) - count(market) AS nulls, count(DISTINCT market) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_city' AS column_name, count(*) AS rows, count(*) - count(order_city) AS nulls, count(DISTINCT order_city) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_country' AS column_name, count(*) AS rows, count(*) - count(order_country) AS nulls, count(DISTINCT order_country) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_customer_id' AS column_name, count(*) AS rows, count(*) - count(order_customer_id) AS nulls, count(DISTINCT order_customer_id) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_date_text' AS column_name, count(*) AS rows, count(*) - count(order_date_text) AS nulls, count(DISTINCT order_date_text) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS nulls, count(DISTINCT order_id) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_item_cardprod_id' AS column_name, count(*) AS rows, count(*) - count(order_item_cardprod_id) AS nulls, count(DISTINCT order_item_cardprod_id) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_item_discount' AS column_name, count(*) AS rows, count(*) - count(order_item_discount) AS nulls, count(DISTINCT order_item_discount) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_item_discount_rate' AS column_name, count(*) AS rows, count(*) - count(order_item_discount_rate) AS nulls, count(DISTINCT order_item_discount_rate) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_item_id' AS column_name, count(*) AS rows, count(*) - count(order_item_id) AS nulls, count(DISTINCT order_item_id) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_item_product_price' AS column_name, count(*) AS rows, count(*) - count(order_item_product_price) AS nulls, count(DISTINCT order_item_product_price) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_item_profit_ratio' AS column_name, count(*) AS rows, count(*) - count(order_item_profit_ratio) AS nulls, count(DISTINCT order_item_profit_ratio) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_item_quantity' AS column_name, count(*) AS rows, count(*) - count(order_item_quantity) AS nulls, count(DISTINCT order_item_quantity) AS distinct_values FROM order_lines
UNION ALL SELECT 'sales' AS column_name, count(*) AS rows, count(*) - count(sales) AS nulls, count(DISTINCT sales) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_item_total' AS column_name, count(*) AS rows, count(*) - count(order_item_total) AS nulls, count(DISTINCT order_item_total) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_profit_per_order' AS column_name, count(*) AS rows, count(*) - count(order_profit_per_order) AS nulls, count(DISTINCT order_profit_per_order) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_region' AS column_name, count(*) AS rows, count(*) - count(order_region) AS nulls, count(DISTINCT order_region) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_state' AS column_name, count(*) AS rows, count(*) - count(order_state) AS nulls, count(DISTINCT order_state) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_status' AS column_name, count(*) AS rows, count(*) - count(order_status) AS nulls, count(DISTINCT order_status) AS distinct_values FROM order_lines
UNION ALL SELECT 'order_zipcode' AS column_name, count(*) AS rows, count(*) - count(order_zipcode) AS nulls, count(DISTINCT order_zipcode) AS distinct_values FROM order_lines
UNION ALL SELECT 'product_card_id' AS column_name, count(*) AS rows, count(*) - count(product_card_id) AS nulls, count(DISTINCT product_card_id) AS distinct_values FROM order_lines
UNION ALL SELECT 'product_category_id' AS column_name, count(*) AS rows, count(*) - count(product_category_id) AS nulls, count(DISTINCT product_category_id) AS distinct_values FROM order_lines
UNION ALL SELECT 'product_description' AS column_name, count(*) AS rows, count(*) - count(product_description) AS nulls, count(DISTINCT product_description) AS distinct_values FROM order_lines
UNION ALL SELECT 'product_image' AS column_name, count(*) AS rows, count(*) - count(product_image) AS nulls, count(DISTINCT product_image) AS distinct_values FROM order_lines
UNION ALL SELECT 'product_name' AS column_name, count(*) AS rows, count(*) - count(product_name) AS nulls, count(DISTINCT product_name) AS distinct_values FROM order_lines
UNION ALL SELECT 'product_price' AS column_name, count(*) AS rows, count(*) - count(product_price) AS nulls, count(DISTINCT product_price) AS distinct_values FROM order_lines
UNION ALL SELECT 'product_status' AS column_name, count(*) AS rows, count(*) - count(product_status) AS nulls, count(DISTINCT product_status) AS distinct_values FROM order_lines
UNION ALL SELECT 'shipping_date_text' AS column_name, count(*) AS rows, count(*) - count(shipping_date_text) AS nulls, count(DISTINCT shipping_date_text) AS distinct_values FROM order_lines
UNION ALL SELECT 'shipping_mode' AS column_name, count(*) AS rows, count(*) - count(shipping_mode) AS nulls, count(DISTINCT shipping_mode) AS distinct_values FROM order_lines
UNION ALL SELECT 'snapshot' AS column_name, count(*) AS rows, count(*) - count(snapshot) AS nulls, count(DISTINCT snapshot) AS distinct_values FROM order_lines
UNION ALL SELECT 'landed_at' AS column_name, count(*) AS rows, count(*) - count(landed_at) AS nulls, count(DISTINCT landed_at) AS distinct_values FROM order_lines
