WITH ids AS (
    UNPIVOT (SELECT order_id, customer_id, product_id, salesperson_id FROM raw_sales)
    ON COLUMNS(*) INTO NAME column_name VALUE spelling
)
SELECT column_name, spelling, upper(rtrim(spelling, ' ')) AS folded_key, count(*) AS row_count
FROM ids
GROUP BY column_name, spelling
QUALIFY count(*) OVER (PARTITION BY column_name, folded_key) > 1
