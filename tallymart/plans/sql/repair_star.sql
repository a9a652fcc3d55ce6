WITH products AS (
    FROM dim_products
    UNION ALL
    FROM ${sold_products} sold ANTI JOIN dim_products USING (product_id)
)
SELECT sale.*, customer_name, city, state, region,
    if(product.product_id IS NULL, 'Unknown Product', product_name) AS product_name,
    if(product.product_id IS NULL, 'Unknown Category', category) AS category,
    if(product.product_id IS NULL, 'Unknown Subcategory', sub_category) AS sub_category,
    unit_price, salesperson_name, order_date
FROM (SELECT * REPLACE (ifnull(customer_id, 'Unknown') AS customer_id) FROM fact_sales) sale
JOIN dim_dates USING (date_id)
LEFT JOIN ${load_dim_customers} customer USING (customer_id)
LEFT JOIN products product USING (product_id)
LEFT JOIN ${load_dim_salesperson} salesperson USING (salesperson_id)
WHERE order_date IS NOT NULL
