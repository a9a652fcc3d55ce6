WITH placed AS (
    SELECT customer_id, customer_name, net_revenue,
        row_number() OVER (ORDER BY net_revenue DESC, customer_id) AS top,
        row_number() OVER (ORDER BY net_revenue, customer_id) AS bottom
    FROM ${customer_revenue_orders}
    WHERE customer_id <> 'Unknown' AND net_revenue IS NOT NULL
)
SELECT name AS side, value::INTEGER AS place, customer_id, customer_name, net_revenue
FROM (UNPIVOT placed ON top, bottom)
WHERE value <= 10
