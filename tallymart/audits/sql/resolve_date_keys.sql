SELECT sale.order_id, sale.product_id, sale.order_date, sale.delivery_date, days.date_id,
    days.delivery_date AS mapped_delivery_date,
    (
        SELECT min(pair.date_id) FROM dim_dates pair
        WHERE pair.order_date = sale.order_date AND pair.delivery_date = sale.delivery_date
    ) AS pair_date_id
FROM ${clean_sales} sale
JOIN (SELECT DISTINCT ON (order_date) * FROM dim_dates ORDER BY date_id) days USING (order_date)
