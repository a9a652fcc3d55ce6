WITH days AS (
    SELECT product_id, order_date, min(unit_price) AS unit_price
    FROM ${clean_sales}
    GROUP BY ALL
    HAVING product_id IS NOT NULL AND count(unit_price) > 0
),
changes AS (
    SELECT * FROM days
    QUALIFY unit_price
        IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY product_id ORDER BY order_date)
)
SELECT product_id, order_date AS valid_from,
    lead(order_date) OVER (PARTITION BY product_id ORDER BY order_date) AS valid_to, unit_price
FROM changes
