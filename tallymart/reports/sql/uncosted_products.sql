SELECT product_id,
    CASE WHEN product_id IN (SELECT product_id FROM product_costs)
        THEN 'null_cost' ELSE 'no_row' END AS reason,
    count(*) AS sale_count, sum(total_price) AS revenue,
    revenue / (SELECT nullif(sum(total_price), 0) FROM fact_sales) AS revenue_share
FROM ${sales_view}
WHERE unit_cost IS NULL
GROUP BY product_id
