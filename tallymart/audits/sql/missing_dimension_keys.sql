WITH sales AS ${clean_sales}
SELECT 'dim_customers' AS table_name, customer_id AS key_value
FROM sales ANTI JOIN dim_customers USING (customer_id)
UNION
SELECT 'dim_products', product_id FROM sales ANTI JOIN dim_products USING (product_id)
UNION
SELECT 'dim_locations', customer_id FROM fact_sales ANTI JOIN dim_locations USING (customer_id)
