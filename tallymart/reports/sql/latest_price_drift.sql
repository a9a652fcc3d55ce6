SELECT year, category, count(*) AS sale_count, sum(total_price) AS revenue,
    sum(order_quantity * unit_price::DECIMAL(24, 4)) AS revenue_at_latest_price,
    100 * ((revenue_at_latest_price - revenue) / nullif(revenue, 0)) AS drift_pct
FROM ${sales_view}
WHERE order_quantity IS NOT NULL AND unit_price IS NOT NULL AND total_price IS NOT NULL
GROUP BY year, category
