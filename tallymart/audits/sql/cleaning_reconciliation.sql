WITH cleaned AS ${clean_sales},
keyed AS (SELECT * FROM cleaned WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
stages (stage_no, stage, row_count, revenue) AS (
    SELECT 1, 'raw', count(*), ifnull(sum(total_price), 0) FROM raw_sales
    UNION ALL SELECT 2, 'dated', count(*), ifnull(sum(total_price), 0) FROM ${repaired_sales}
    UNION ALL SELECT 3, 'cleaned', count(*), ifnull(sum(total_price), 0) FROM cleaned
    UNION ALL SELECT 4, 'keyed', count(*), ifnull(sum(total_price), 0) FROM keyed
    UNION ALL SELECT 5, 'known_customer', count(*), ifnull(sum(total_price), 0) FROM keyed
    WHERE customer_id <> 'Unknown'
)
SELECT *, ifnull(lag(row_count) OVER steps - row_count, 0) AS rows_lost,
    ifnull(lag(revenue) OVER steps - revenue, 0) AS revenue_lost
FROM stages
WINDOW steps AS (ORDER BY stage_no)
