SELECT order_id, count(*) AS row_count
FROM raw_sales
GROUP BY ALL
HAVING row_count > 1
