WITH days AS (SELECT order_date, min(date_id) AS date_id FROM ${load_dim_dates} GROUP BY ALL)
SELECT *, 'kept' AS load_action FROM fact_sales
UNION ALL
SELECT order_id, customer_id, product_id, salesperson_id, date_id, order_quantity, total_price,
    discount, return_status, 'inserted'
FROM ${clean_sales} sale
JOIN days USING (order_date)
ANTI JOIN fact_sales USING (order_id, product_id)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
