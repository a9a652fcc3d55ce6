WITH dates AS (
    SELECT row_number() OVER (ORDER BY order_date, delivery_date) AS date_id, * FROM ${sold_dates}
),
days AS (SELECT DISTINCT ON (order_date) * FROM dates ORDER BY date_id)
SELECT order_id, customer_id, product_id, salesperson_id, date_id, order_quantity, total_price,
    discount, return_status, customer.* EXCLUDE (customer_id), product.* EXCLUDE (product_id),
    salesperson.salesperson_name, days.* EXCLUDE (date_id)
FROM ${clean_sales} sale
LEFT JOIN days USING (order_date)
LEFT JOIN ${sold_customers} customer USING (customer_id)
LEFT JOIN ${sold_products} product USING (product_id)
LEFT JOIN ${sold_salespeople} salesperson USING (salesperson_id)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
