WITH early AS MATERIALIZED (
    WITH one_extract AS (FROM raw_sales WHERE loaded_at < '2025-01-01')
    FROM ${strictly_cleaned_extract}
),
late AS MATERIALIZED (
    WITH one_extract AS (FROM raw_sales WHERE loaded_at >= '2025-01-01')
    FROM ${strictly_cleaned_extract}
),
dim_customers AS (WITH raw_sales AS (FROM early) FROM ${sold_customers}),
dim_products AS (WITH raw_sales AS (FROM early) FROM ${sold_products}),
dim_salesperson AS (WITH raw_sales AS (FROM early) FROM ${sold_salespeople}),
dim_dates AS (
    WITH raw_sales AS (FROM early)
    SELECT row_number() OVER (ORDER BY order_date, delivery_date) AS date_id, * FROM ${sold_dates}
),
built AS (WITH raw_sales AS (FROM early) SELECT *, 1 AS extract_no FROM ${clean_sales}),
raw_sales AS (FROM late),
sales AS (
    FROM built
    UNION ALL
    SELECT *, 2 FROM ${clean_sales} added ANTI JOIN built USING (order_id, product_id)
)
SELECT order_id, customer_id, product_id, salesperson_id, date_id, order_quantity, total_price,
    discount, return_status, customer.* EXCLUDE (customer_id, load_action),
    product.* EXCLUDE (product_id, load_action), salesperson.salesperson_name, order_date,
    delivery_date, year, month, quarter, extract_no
FROM sales
LEFT JOIN ${load_dim_dates} dates USING (order_date, delivery_date)
LEFT JOIN ${load_dim_customers} customer USING (customer_id)
LEFT JOIN ${load_dim_products} product USING (product_id)
LEFT JOIN ${load_dim_salesperson} salesperson USING (salesperson_id)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
