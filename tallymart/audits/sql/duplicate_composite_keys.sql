SELECT order_id, customer_id, order_date, count(*) AS row_count
FROM ${repaired_sales}
GROUP BY ALL
HAVING row_count > 1
