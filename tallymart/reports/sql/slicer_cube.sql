SELECT * EXCLUDE (profit), net_revenue / order_count AS aov,
    100 * ((revenue - net_revenue) / nullif(revenue, 0)) AS discount_pct, profit
FROM (
    SELECT grouping(year, category, state, region)::INTEGER AS grain, year, category, state, region,
        count(DISTINCT order_id) AS order_count, sum(total_price) AS revenue,
        sum(net_revenue) AS net_revenue, sum(profit) AS profit
    FROM ${sales_view}
    GROUP BY CUBE (year, category, state, region)
    HAVING count(*) > 0
)
