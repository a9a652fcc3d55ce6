SELECT order_id, product_id, 'customer_id' AS column_name, customer_id AS key_value
FROM fact_sales ANTI JOIN dim_customers USING (customer_id)
UNION ALL
SELECT order_id, product_id, 'product_id', product_id
FROM fact_sales ANTI JOIN dim_products USING (product_id)
UNION ALL
SELECT order_id, product_id, 'salesperson_id', salesperson_id
FROM fact_sales ANTI JOIN dim_salesperson USING (salesperson_id)
UNION ALL
SELECT order_id, product_id, 'date_id', date_id::VARCHAR
FROM fact_sales ANTI JOIN dim_dates USING (date_id)
