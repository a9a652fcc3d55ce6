SELECT region, state, count(DISTINCT order_id) AS order_count, sum(net_revenue) AS net_revenue,
    sum(profit) AS profit
FROM ${sales_view}
GROUP BY ALL
