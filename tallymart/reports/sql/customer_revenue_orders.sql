SELECT *, net_revenue / nullif(sum(net_revenue) OVER (), 0) AS net_share
FROM (
    SELECT customer_id, customer_name, count(DISTINCT order_id) AS order_count,
        sum(net_revenue) AS net_revenue
    FROM ${sales_view}
    GROUP BY ALL
)
