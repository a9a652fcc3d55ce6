WITH checked AS (
    SELECT order_id, product_id, order_date, delivery_date, order_quantity, unit_price, total_price,
        discount,
        year(order_date) < 1971 OR year(delivery_date) > 2098 AS stand_in_date,
        delivery_date - order_date > 365 AS endless_delivery,
        order_quantity <= 0 AS no_units,
        total_price < 0 AS negative_total,
        total_price <> order_quantity * unit_price::DECIMAL(20, 2) AS total_mismatch,
        discount > 1 AS discount_above_price
    FROM ${clean_sales}
)
SELECT * EXCLUDE (holds)
FROM (
    UNPIVOT checked
    ON stand_in_date, endless_delivery, no_units, negative_total, total_mismatch,
        discount_above_price
    INTO NAME problem VALUE holds
)
WHERE holds
