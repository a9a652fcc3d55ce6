SELECT year, quarter, category, sale_count, order_count, revenue, net_revenue, discount_amount,
    100 * (discount_amount / nullif(revenue, 0)) AS discount_pct, net_revenue / order_count AS aov,
    profit, profit_before_discount, costed_net, uncosted_count,
    profit / nullif(costed_net, 0) AS margin, costed_net / nullif(profit, 0) AS revenue_profit_ratio
FROM (
    SELECT year, quarter, category, count(*) AS sale_count, count(DISTINCT order_id) AS order_count,
        sum(total_price) AS revenue, sum(net_revenue) AS net_revenue,
        sum(total_price - net_revenue) AS discount_amount, sum(profit) AS profit,
        sum(profit + total_price - net_revenue) AS profit_before_discount,
        sum(net_revenue) FILTER (profit IS NOT NULL) AS costed_net,
        count(*) - count(profit) AS uncosted_count
    FROM ${sales_view}
    GROUP BY ALL
)
