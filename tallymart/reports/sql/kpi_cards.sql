SELECT *, net_revenue / nullif(order_count, 0) AS aov,
    100 * ((revenue - net_revenue) / nullif(revenue, 0)) AS discount_pct
FROM (
    SELECT count(DISTINCT order_id) AS order_count, sum(total_price) AS revenue,
        sum(net_revenue) AS net_revenue
    FROM ${sales_view}
)
