SELECT order_id, product_id, date_id
FROM fact_sales
WHERE date_id IN (SELECT date_id FROM dim_dates WHERE order_date IS NULL)
