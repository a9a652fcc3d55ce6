WITH sales AS (SELECT *, total_price::DECIMAL(20, 2) * (1 - discount) AS net FROM ${build_star})
SELECT salesperson_id, salesperson_name, count(DISTINCT order_id) AS order_count,
    sum(total_price) AS revenue, sum(net) AS net_revenue,
    sum(net - order_quantity * unit_cost::DECIMAL(20, 4)) AS profit
FROM sales
LEFT JOIN product_costs USING (product_id)
GROUP BY ALL
