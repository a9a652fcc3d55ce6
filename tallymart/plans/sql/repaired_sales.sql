SELECT * REPLACE (
    least(order_date, delivery_date) AS order_date,
    greatest(order_date, delivery_date) AS delivery_date,
    ifnull(customer_id, 'Unknown') AS customer_id,
    abs(ifnull(discount, 0))::DECIMAL(5, 2) AS discount,
    ifnull(return_status, 'Not Returned') AS return_status
)
FROM ${stage_raw_sales} staged
WHERE staged.order_date IS NOT NULL AND staged.delivery_date IS NOT NULL
