SELECT DISTINCT customer_id
FROM raw_sales
WHERE customer_id <> ALL (SELECT customer_id FROM dim_customers)
