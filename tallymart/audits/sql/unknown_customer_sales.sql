SELECT *
FROM fact_sales
WHERE customer_id = 'Unknown'
