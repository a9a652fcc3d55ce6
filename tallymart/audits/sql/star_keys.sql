SELECT 'dim_customers' AS table_name, customer_id AS key_value FROM dim_customers
UNION ALL SELECT 'dim_products', product_id FROM dim_products
UNION ALL SELECT 'dim_salesperson', salesperson_id FROM dim_salesperson
UNION ALL SELECT 'dim_dates', date_id::VARCHAR FROM dim_dates
UNION ALL SELECT 'fact_sales', order_id FROM fact_sales
