SELECT
    CASE grouping(year, month, category, customer_id, salesperson_id, level)
        WHEN 63 THEN 'total' WHEN 61 THEN 'salesperson' WHEN 31 THEN 'year' WHEN 15 THEN 'month'
        WHEN 23 THEN 'year_category' WHEN 59 THEN 'customer' WHEN 51 THEN 'customer_category'
        WHEN 62 THEN 'discount'
    END AS grain,
    year, month, category, customer_id, salesperson_id, level AS discount,
    sum(total_price) AS revenue, sum(net_revenue) AS net_revenue, sum(profit) AS profit,
    count(DISTINCT order_id) AS order_count
FROM (SELECT *, ifnull(discount, 0)::DECIMAL(5, 2) AS level FROM ${sales_view})
GROUP BY GROUPING SETS (
    (), (salesperson_id), (year), (year, month), (year, category), (customer_id),
    (customer_id, category), (level)
)
HAVING count(*) > 0
