SELECT make_timestamp(epoch_us(loaded_at))::DATE AS load_date, count(*) AS row_count,
    count(*) FILTER (delivery_date - order_date IS NULL) AS undated,
    count(*) FILTER (order_date > delivery_date) AS inverted,
    count(*) FILTER (customer_id IS NULL) AS null_customers,
    count(*) FILTER (order_id IS NULL OR product_id IS NULL) AS null_keys,
    count(*) FILTER (discount IS NULL) AS null_discounts,
    count(*) FILTER (discount < 0) AS negative_discounts
FROM ${stage_raw_sales}
GROUP BY ALL
