SELECT *,
    (total_price::DECIMAL(20, 2) * (1 - ifnull(discount, 0)))::DECIMAL(38, 4) AS net_revenue,
    (net_revenue - order_quantity * unit_cost::DECIMAL(20, 4))::DECIMAL(38, 4) AS profit
FROM fact_sales
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN product_costs USING (product_id)
LEFT JOIN dim_salesperson USING (salesperson_id)
LEFT JOIN dim_dates USING (date_id)
