WITH shown AS (
    SELECT product_id, offer_date AS order_date, ifnull(discount, 0)::DECIMAL(5, 2) AS level,
        sum(shoppers) AS shown_to
    FROM product_offers
    WHERE shoppers > 0 AND product_id IS NOT NULL AND offer_date IS NOT NULL
    GROUP BY ALL
),
sold AS (
    SELECT product_id, order_date, ifnull(discount, 0)::DECIMAL(5, 2) AS level, count(*) AS sales,
        sum(greatest(order_quantity, 0)) AS units
    FROM ${sales_view}
    GROUP BY ALL
)
SELECT category, level AS discount, sum(shown_to)::BIGINT AS shoppers,
    ifnull(sum(sales), 0)::BIGINT AS sale_count, sale_count / shoppers AS conversion,
    ifnull(sum(units), 0) / shoppers AS units_per_shopper
FROM shown
LEFT JOIN sold USING (product_id, order_date, level)
LEFT JOIN dim_products USING (product_id)
WHERE level >= 0 AND level < 1
GROUP BY category, level
