SELECT year, category, sum(total_price) AS revenue, sum(net_revenue) AS net_revenue
FROM ${sales_view}
GROUP BY ALL
