SELECT salesperson_id, salesperson_name, order_count, revenue, net_revenue, profit,
    net_revenue / order_count AS aov
FROM ${salesperson_totals}
