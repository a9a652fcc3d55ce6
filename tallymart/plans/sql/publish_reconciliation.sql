WITH judged AS (
    SELECT *, nullif(concat_ws(',',
        if(count(*) OVER (PARTITION BY order_id) > 1, 'unique:order_id', NULL), unresolved
    ), '') AS broken_rules
    FROM fact_sales
    LEFT JOIN (
        SELECT order_id, product_id, string_agg(
            'foreign_key:' || column_name, ',' ORDER BY column_name = 'date_id', column_name
        ) AS unresolved
        FROM ${orphan_foreign_keys}
        WHERE key_value IS NOT NULL
        GROUP BY ALL
    ) USING (order_id, product_id)
)
SELECT
    CASE
        WHEN broken_rules IS NOT NULL THEN 'quarantined'
        WHEN customer_id = 'Unknown' THEN 'unknown_customer'
        ELSE 'published'
    END AS outcome,
    broken_rules, count(*) AS sale_count, sum(total_price) AS revenue
FROM judged
GROUP BY ALL
