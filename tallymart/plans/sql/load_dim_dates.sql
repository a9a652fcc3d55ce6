SELECT *, 'kept' AS load_action FROM dim_dates
UNION ALL
SELECT (SELECT ifnull(max(date_id), 0) FROM dim_dates)
    + row_number() OVER (ORDER BY order_date, delivery_date), *, 'inserted'
FROM ${sold_dates} sold
ANTI JOIN dim_dates USING (order_date, delivery_date)
