WITH days AS (
    SELECT DISTINCT ON (customer_id, order_date) customer_id, order_date, city, state, region
    FROM ${clean_sales}
    WHERE customer_id <> 'Unknown'
    ORDER BY ALL
),
moves AS (
    FROM days
    QUALIFY [city, state, region] IS DISTINCT FROM
        lag([city, state, region]) OVER (PARTITION BY customer_id ORDER BY order_date)
)
SELECT customer_id, order_date AS valid_from,
    lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS valid_to,
    city, state, region
FROM moves
