WITH places AS (
    SELECT customer_id, unnest([1, 2, 3]) AS place, unnest(['city', 'state', 'region']) AS name,
        upper(trim(unnest([c.city, c.state, c.region]), ' ')) AS in_customers,
        upper(trim(unnest([l.city, l.state, l.region]), ' ')) AS in_locations
    FROM dim_customers c JOIN dim_locations l USING (customer_id)
),
conflicting AS (
    SELECT customer_id, string_agg(name, ',' ORDER BY place) AS conflicts
    FROM places
    WHERE in_customers NOT IN ('', 'UNKNOWN', in_locations) AND in_locations NOT IN ('', 'UNKNOWN')
    GROUP BY customer_id
)
SELECT customer_id, c.city, c.state, c.region, l.city AS address_city, l.state AS address_state,
    l.region AS address_region, conflicts, count(order_id) AS sale_count, sum(total_price) AS revenue
FROM conflicting
JOIN dim_customers c USING (customer_id)
JOIN dim_locations l USING (customer_id)
LEFT JOIN fact_sales USING (customer_id)
GROUP BY ALL
