SELECT product_id,
    unnest(first({product_name: product_name, category: category, sub_category: sub_category}
        ORDER BY order_date DESC, product_name, category, sub_category)),
    (first(unit_price ORDER BY order_date DESC, unit_price) FILTER (unit_price IS NOT NULL))
        ::DECIMAL(19, 4) AS unit_price
FROM ${clean_sales}
GROUP BY product_id
HAVING product_id IS NOT NULL
