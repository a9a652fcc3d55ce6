SELECT order_id, product_id, order_date
FROM ${clean_sales} sale
ANTI JOIN dim_dates USING (order_date)
