WITH published AS ${publish_sales},
fact_sales AS (FROM published),
totals AS (
    SELECT
        CASE grouping(year, category, region, salesperson_id, customer_id)
            WHEN 31 THEN 'total' WHEN 15 THEN 'month' WHEN 23 THEN 'category' WHEN 27 THEN 'place'
            WHEN 29 THEN 'salesperson' WHEN 30 THEN 'customer'
        END AS grain,
        year, month, category, region, state, salesperson_id, customer_id,
        count(DISTINCT order_id) AS order_count, sum(total_price) AS revenue,
        sum(net_revenue) AS net_revenue, sum(profit) AS profit
    FROM ${sales_view}
    GROUP BY GROUPING SETS (
        (), (year, month), (category), (region, state), (salesperson_id), (customer_id)
    )
)
SELECT *, net_revenue / nullif(order_count, 0) AS aov,
    100 * ((revenue - net_revenue) / nullif(revenue, 0)) AS discount_pct,
    net_revenue / (SELECT nullif(net_revenue, 0) FROM totals WHERE grain = 'total') AS net_share
FROM totals
