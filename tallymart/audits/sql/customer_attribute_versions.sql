SELECT customer_id, customer_name, city, state, region, count(*) AS sale_count,
    min(order_date) AS first_seen, max(order_date) AS last_seen,
    count(*) OVER (PARTITION BY customer_id) AS version_count
FROM ${clean_sales}
GROUP BY customer_id, customer_name, city, state, region
