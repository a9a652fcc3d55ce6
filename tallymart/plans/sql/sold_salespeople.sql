SELECT salesperson_id,
    first(salesperson_name ORDER BY order_date DESC, salesperson_name) AS salesperson_name
FROM ${clean_sales}
GROUP BY salesperson_id
HAVING salesperson_id IS NOT NULL
