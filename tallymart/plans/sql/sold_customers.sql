SELECT customer_id,
    unnest(first({customer_name: customer_name, city: city, state: state, region: region}
        ORDER BY order_date DESC, customer_name, city, state, region))
FROM ${clean_sales}
WHERE customer_id <> 'Unknown'
GROUP BY customer_id
UNION ALL
SELECT 'Unknown', 'Unknown Customer', NULL, NULL, NULL
