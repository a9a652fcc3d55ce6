SELECT salesperson_id, salesperson_name, profit,
    rank() OVER (ORDER BY profit DESC NULLS LAST) AS profit_rank
FROM ${salesperson_totals}
WHERE salesperson_id IS NOT NULL
