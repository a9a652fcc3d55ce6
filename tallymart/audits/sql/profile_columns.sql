WITH profiles AS (
    UNPIVOT (SELECT 'raw_sales' AS table_name, ${column_profile} FROM raw_sales)
    ON * EXCLUDE (table_name)
    UNION ALL
    UNPIVOT (SELECT 'fact_sales' AS table_name, ${column_profile} FROM fact_sales)
    ON * EXCLUDE (table_name)
    UNION ALL
    UNPIVOT (SELECT 'dim_customers' AS table_name, ${column_profile} FROM dim_customers)
    ON * EXCLUDE (table_name)
    UNION ALL
    UNPIVOT (SELECT 'dim_products' AS table_name, ${column_profile} FROM dim_products)
    ON * EXCLUDE (table_name)
    UNION ALL
    UNPIVOT (SELECT 'dim_salesperson' AS table_name, ${column_profile} FROM dim_salesperson)
    ON * EXCLUDE (table_name)
    UNION ALL
    UNPIVOT (SELECT 'dim_dates' AS table_name, ${column_profile} FROM dim_dates)
    ON * EXCLUDE (table_name)
)
SELECT table_name, name AS column_name,
    CASE value.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(value.kind) END AS data_type,
    value.total AS row_count, value.total - value.filled AS null_count,
    CASE WHEN value.kind = 'VARCHAR' THEN value.longest::INTEGER END AS max_length
FROM profiles
