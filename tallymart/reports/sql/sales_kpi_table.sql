SELECT is_total, salesperson_id, salesperson_name, order_count, revenue, net_revenue,
    net_revenue / nullif(order_count, 0) AS aov,
    100 * ((revenue - net_revenue) / nullif(revenue, 0)) AS discount_pct,
    (revenue - net_revenue)::DECIMAL(38, 4) AS discount_amount, profit
FROM (
    SELECT false AS is_total, * FROM ${salesperson_totals}
    UNION ALL BY NAME
    SELECT true AS is_total, count(DISTINCT order_id) AS order_count, sum(total_price) AS revenue,
        sum(net_revenue) AS net_revenue, sum(profit) AS profit
    FROM ${sales_view}
)
