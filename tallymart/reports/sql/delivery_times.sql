WITH delays AS (
    SELECT region, date_trunc('month', order_date)::DATE AS month_start, count(*) AS sale_count,
        list_sort(list((delivery_date - order_date)::INTEGER)) AS waits
    FROM ${clean_sales}
    GROUP BY ALL
)
SELECT region, month_start, sale_count, waits[(sale_count + 1) // 2] AS median_days,
    waits[(9 * sale_count + 9) // 10] AS p90_days, waits[sale_count] AS max_days
FROM delays
