WITH staged AS (FROM ${stage_raw_sales}),
dated AS (FROM staged WHERE order_date IS NOT NULL AND delivery_date IS NOT NULL)
SELECT 'dropped' AS repair, column_name, row_count
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(['order_date', 'delivery_date'])) FROM staged)
    ON COLUMNS(*) INTO NAME column_name VALUE row_count
)
UNION ALL
SELECT 'filled', *
FROM (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(['customer_id', 'discount', 'return_status'])) FROM dated
    ) ON COLUMNS(*)
)
UNION ALL
SELECT 'unsigned', 'discount', count(*) FROM dated WHERE discount < 0
UNION ALL
SELECT 'swapped', 'order_date', count(*) FROM dated WHERE order_date > delivery_date
UNION ALL
SELECT 'standardised', *
FROM (
    UNPIVOT (
        SELECT count(nullif(COLUMNS(*), upper(trim(COLUMNS(*), ' '))))
        FROM (SELECT category, sub_category, payment_method, city, state, region FROM dated)
    ) ON COLUMNS(*)
)
