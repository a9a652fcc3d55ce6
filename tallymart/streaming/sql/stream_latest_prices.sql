SELECT DISTINCT ON (product_id)
    product_id, unit_price::DECIMAL(19, 4) AS unit_price, order_date AS price_date
FROM ${repaired_sales}
WHERE unit_price IS NOT NULL AND product_id IS NOT NULL
ORDER BY price_date DESC, unit_price
