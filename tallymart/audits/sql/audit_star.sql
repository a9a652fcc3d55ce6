WITH audited (table_name, column_name) AS (
    VALUES ('dim_customers', 'customer_id'), ('dim_products', 'product_id'),
        ('dim_salesperson', 'salesperson_id'), ('dim_dates', 'date_id'), ('fact_sales', 'order_id')
),
held AS (SELECT table_name, key_value, count(*) AS holders FROM ${star_keys} GROUP BY ALL),
key_checks AS (
    SELECT table_name, column_name, ifnull(sum(holders), 0)::BIGINT AS row_count,
        ifnull(sum(holders) FILTER (key_value IS NULL), 0)::BIGINT AS null_key,
        count(*) FILTER (holders > 1) AS duplicate_key
    FROM audited
    LEFT JOIN held USING (table_name)
    GROUP BY ALL
)
SELECT name AS check_name, table_name, column_name, value AS finding_count
FROM (UNPIVOT key_checks ON row_count, null_key, duplicate_key)
UNION ALL
SELECT 'orphan', 'fact_sales', column_name, count(orphan.column_name)
FROM audited
LEFT JOIN ${orphan_foreign_keys} orphan USING (column_name)
WHERE table_name <> 'fact_sales'
GROUP BY column_name
UNION ALL
SELECT 'undated', 'fact_sales', 'date_id', count(*) FROM ${invalid_date_mapping}
