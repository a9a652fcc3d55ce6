SELECT *
FROM ${sales_view}
WHERE customer_id <> 'Unknown' AND order_date IS NOT NULL
