SELECT (SELECT ifnull(max(location_id), 0) FROM dim_locations)
    + row_number() OVER (ORDER BY customer_id) AS location_id,
    customer_id, 'Unknown' AS city, 'Unknown' AS state, 'Unknown' AS country, 'Unknown' AS region
FROM (SELECT customer_id FROM fact_sales EXCEPT SELECT customer_id FROM dim_locations)
WHERE customer_id IS NOT NULL
