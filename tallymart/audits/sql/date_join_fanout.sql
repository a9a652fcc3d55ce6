SELECT order_id, product_id, count(*) AS match_count
FROM ${clean_sales} sale
JOIN dim_dates USING (order_date)
GROUP BY ALL
HAVING match_count > 1
