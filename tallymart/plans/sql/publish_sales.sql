SELECT *
FROM (SELECT * FROM fact_sales QUALIFY count(*) OVER (PARTITION BY order_id) = 1)
WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM dim_customers))
    AND product_id IN (SELECT product_id FROM dim_products)
    AND (salesperson_id IS NULL OR salesperson_id IN (SELECT salesperson_id FROM dim_salesperson))
    AND (date_id IS NULL OR date_id IN (SELECT date_id FROM dim_dates))
    AND customer_id IS DISTINCT FROM 'Unknown'
