WITH customers AS (
    SELECT customer_id, ifnull(net_revenue, 0) AS net
    FROM ${customer_revenue_orders}
    WHERE customer_id <> 'Unknown'
)
SELECT customer_id, row_number() OVER standing AS place, net AS net_revenue,
    sum(net) OVER standing AS running_net,
    sum(net) OVER standing / nullif(sum(net) OVER (), 0) AS running_share
FROM customers
WINDOW standing AS (ORDER BY net DESC, customer_id)
