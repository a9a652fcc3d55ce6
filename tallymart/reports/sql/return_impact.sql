SELECT category, sub_category, count(*) AS sale_count, count(*) FILTER (returned) AS returned_count,
    returned_count / sale_count AS return_rate, sum(net_revenue) AS net_revenue,
    sum(net_revenue) FILTER (returned) AS returned_net
FROM (SELECT *, lower(trim(return_status, ' ')) = 'returned' AS returned FROM ${sales_view})
GROUP BY category, sub_category
