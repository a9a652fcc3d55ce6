SELECT *, profit / nullif(costed_net, 0) AS margin,
    costed_net / nullif(profit, 0) AS revenue_profit_ratio
FROM (
    SELECT ifnull(discount, 0)::DECIMAL(5, 2) AS discount, count(DISTINCT order_id) AS order_count,
        sum(net_revenue) AS net_revenue, sum(profit) AS profit,
        sum(net_revenue) FILTER (profit IS NOT NULL) AS costed_net
    FROM ${sales_view}
    GROUP BY ALL
)
