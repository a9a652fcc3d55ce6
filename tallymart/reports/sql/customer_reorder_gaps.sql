WITH orders AS (
    SELECT customer_id, min(order_date) AS ordered
    FROM ${purchase_history}
    GROUP BY customer_id, order_id
),
gaps AS (
    SELECT *, ordered - lag(ordered) OVER (PARTITION BY customer_id ORDER BY ordered) AS gap
    FROM orders
)
SELECT customer_id, count(*) AS order_count, min(ordered) AS first_order,
    max(ordered) AS last_order, median(gap) AS median_gap, max(gap)::INTEGER AS max_gap
FROM gaps
GROUP BY ALL
