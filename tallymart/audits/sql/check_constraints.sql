WITH counts AS (
    SELECT
        count(*) - count(order_id) AS "not_null order_id",
        count(*) - count(product_id) AS "not_null product_id",
        count(order_id) - count(DISTINCT order_id) AS "unique order_id",
        count(pair) - count(DISTINCT pair) AS "unique order_id,product_id",
        count(*) FILTER (length(order_id) > 50) AS "max_length order_id",
        count(*) FILTER (length(customer_id) > 50) AS "max_length customer_id",
        count(*) FILTER (length(customer_name) > 255) AS "max_length customer_name",
        count(*) FILTER (length(city) > 255) AS "max_length city",
        count(*) FILTER (length(state) > 255) AS "max_length state",
        count(*) FILTER (length(region) > 255) AS "max_length region",
        count(*) FILTER (length(product_id) > 50) AS "max_length product_id",
        count(*) FILTER (length(product_name) > 255) AS "max_length product_name",
        count(*) FILTER (length(category) > 100) AS "max_length category",
        count(*) FILTER (length(sub_category) > 100) AS "max_length sub_category",
        count(*) FILTER (length(salesperson_id) > 50) AS "max_length salesperson_id",
        count(*) FILTER (length(salesperson_name) > 255) AS "max_length salesperson_name",
        count(*) FILTER (length(return_status) > 50) AS "max_length return_status",
        count(customer_id) FILTER (NOT has_customer) AS "foreign_key customer_id",
        count(product_id) FILTER (NOT has_product) AS "foreign_key product_id",
        count(salesperson_id) FILTER (NOT has_salesperson) AS "foreign_key salesperson_id"
    FROM (
        SELECT *,
            CASE WHEN order_id || product_id IS NOT NULL THEN [order_id, product_id] END AS pair,
            customer_id IN (SELECT customer_id FROM dim_customers) AS has_customer,
            product_id IN (SELECT product_id FROM dim_products) AS has_product,
            salesperson_id IN (SELECT salesperson_id FROM dim_salesperson) AS has_salesperson
        FROM raw_sales
    )
)
SELECT split_part(name, ' ', 1) AS rule_name, split_part(name, ' ', 2) AS column_name,
    value AS violations
FROM (UNPIVOT counts ON COLUMNS(*))
