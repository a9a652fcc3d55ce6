SELECT fact_sales.*, unit_price
FROM fact_sales
JOIN dim_products USING (product_id)
