SELECT salesperson_id, salesperson_name, net_revenue,
    net_revenue / nullif(sum(net_revenue) OVER (), 0) AS net_share
FROM ${salesperson_totals}
