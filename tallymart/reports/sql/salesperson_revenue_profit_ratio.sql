SELECT salesperson_id, salesperson_name, profit, costed_net,
    costed_net / nullif(profit, 0) AS revenue_profit_ratio, profit / nullif(costed_net, 0) AS margin
FROM ${salesperson_totals}
