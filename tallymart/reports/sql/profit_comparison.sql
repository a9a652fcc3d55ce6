SELECT salesperson_id, salesperson_name, profit,
    profit / nullif(sum(profit) OVER (), 0) AS profit_share, uncosted_count
FROM ${salesperson_totals}
