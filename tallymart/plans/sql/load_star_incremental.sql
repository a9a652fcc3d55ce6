WITH loaded_fact AS ${load_fact_incremental},
actions AS (
    SELECT 'dim_customers' AS table_name, load_action FROM ${load_dim_customers}
    UNION ALL SELECT 'dim_products', load_action FROM ${load_dim_products}
    UNION ALL SELECT 'dim_salesperson', load_action FROM ${load_dim_salesperson}
    UNION ALL SELECT 'dim_dates', load_action FROM ${load_dim_dates}
    UNION ALL SELECT 'fact_sales', load_action FROM loaded_fact
    UNION ALL SELECT 'dim_locations', 'kept' FROM dim_locations
    UNION ALL SELECT 'dim_locations', 'inserted'
    FROM (SELECT customer_id FROM loaded_fact EXCEPT SELECT customer_id FROM dim_locations)
    WHERE customer_id IS NOT NULL
    -- A table that stays empty is listed too.
    UNION ALL SELECT *, NULL
    FROM unnest(['dim_products', 'dim_salesperson', 'dim_dates', 'fact_sales', 'dim_locations'])
)
SELECT table_name,
    count(*) FILTER (load_action <> 'inserted') AS rows_before,
    count(*) FILTER (load_action = 'inserted') AS rows_inserted,
    count(*) FILTER (load_action = 'updated') AS rows_updated,
    count(load_action) AS rows_after
FROM actions
GROUP BY table_name
