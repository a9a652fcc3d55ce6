SELECT salesperson_id, salesperson_name, count(DISTINCT order_id) AS order_count,
    sum(total_price) AS revenue, sum(net_revenue) AS net_revenue, sum(profit) AS profit,
    sum(net_revenue) FILTER (profit IS NOT NULL) AS costed_net,
    count(*) - count(profit) AS uncosted_count
FROM ${sales_view}
GROUP BY ALL
