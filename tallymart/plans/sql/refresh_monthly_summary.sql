SELECT year, month, count(*) AS sale_count,
    count(*) FILTER (sale.load_action = 'inserted') AS added_count,
    count(DISTINCT order_id) AS order_count, sum(total_price) AS revenue,
    sum(total_price::DECIMAL(20, 2) * (1 - ifnull(discount, 0))) AS net_revenue
FROM ${load_fact_incremental} sale
LEFT JOIN ${load_dim_dates} dates USING (date_id)
GROUP BY year, month
