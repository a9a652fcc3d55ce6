WITH sales AS (FROM ${clean_sales}),
members AS (
    SELECT 'dim_customers' AS table_name, customer_id AS key_value,
        ['customer_name', 'city', 'state', 'region'] AS details,
        [held.customer_name, held.city, held.state, held.region] AS held_values,
        [sold.customer_name, sold.city, sold.state, sold.region] AS sold_values,
        (SELECT max(order_date) FROM sales WHERE customer_id = held.customer_id) AS last_sold
    FROM dim_customers held JOIN ${sold_customers} sold USING (customer_id)
    WHERE customer_id <> 'Unknown'
    UNION ALL
    SELECT 'dim_products', product_id,
        ['product_name', 'category', 'sub_category'],
        [held.product_name, held.category, held.sub_category],
        [sold.product_name, sold.category, sold.sub_category],
        (SELECT max(order_date) FROM sales WHERE product_id = held.product_id)
    FROM dim_products held JOIN ${sold_products} sold USING (product_id)
    UNION ALL
    SELECT 'dim_salesperson', salesperson_id,
        ['salesperson_name'], [held.salesperson_name], [sold.salesperson_name],
        (SELECT max(order_date) FROM sales WHERE salesperson_id = held.salesperson_id)
    FROM dim_salesperson held JOIN ${sold_salespeople} sold USING (salesperson_id)
)
FROM (
    SELECT table_name, key_value, unnest(details) AS column_name,
        unnest(held_values) AS stored_value, unnest(sold_values) AS latest_value, last_sold
    FROM members
)
WHERE stored_value IS DISTINCT FROM latest_value
