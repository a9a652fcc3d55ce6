SELECT *, CASE WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN order_id END AS split_order
FROM ${sales_view}
