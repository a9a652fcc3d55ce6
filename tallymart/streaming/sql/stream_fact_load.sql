-- New date ids are those of a stream that finds all rows waiting.
WITH appended AS (
    SELECT DISTINCT ON (order_id, product_id) *
    FROM ${repaired_sales} sale
    ANTI JOIN fact_sales USING (order_id, product_id)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    ORDER BY loaded_at, customer_id, order_date, salesperson_id, order_quantity, total_price,
        discount, return_status, delivery_date
),
dates AS (
    SELECT date_id, order_date FROM dim_dates
    UNION ALL
    SELECT (SELECT ifnull(max(date_id), 0) FROM dim_dates)
        + row_number() OVER (ORDER BY order_date, delivery_date), order_date
    FROM (
        SELECT order_date, delivery_date FROM appended
        EXCEPT SELECT order_date, delivery_date FROM dim_dates
    )
)
SELECT order_id, customer_id, product_id, salesperson_id, date_id, order_quantity, total_price,
    discount, return_status, order_date, loaded_at
FROM appended
JOIN (SELECT order_date, min(date_id) AS date_id FROM dates GROUP BY ALL) days USING (order_date)
