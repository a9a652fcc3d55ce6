SELECT ifnull(discount > 0, false) AS discounted, count(DISTINCT order_id) AS order_count,
    sum(total_price) AS revenue, sum(net_revenue) AS net_revenue, sum(profit) AS profit
FROM ${sales_view}
GROUP BY ALL
