SELECT customer_id, customer_name, category, count(DISTINCT order_id) AS order_count,
    sum(net_revenue) AS net_revenue
FROM ${sales_view}
GROUP BY ALL
