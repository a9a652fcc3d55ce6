SELECT fact_sales.*, city, state, country, region
FROM fact_sales
LEFT JOIN dim_locations USING (customer_id)
