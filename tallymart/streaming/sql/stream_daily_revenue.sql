WITH sent_once AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM raw_sales),
sales AS (
    WITH raw_sales AS (SELECT * FROM sent_once)
    SELECT *, total_price::DECIMAL(20, 2) * (1 - discount) AS net FROM ${repaired_sales}
)
SELECT order_date, upper(trim(region, ' ')) AS region, count(*) AS sale_count,
    sum(total_price) AS revenue, sum(net) AS net_revenue,
    sum(net - order_quantity * unit_cost::DECIMAL(20, 4)) AS profit
FROM sales
LEFT JOIN product_costs USING (product_id)
GROUP BY ALL
