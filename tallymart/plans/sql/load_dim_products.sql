WITH sold AS ${sold_products}
SELECT stored.* REPLACE (ifnull(sold.unit_price, stored.unit_price) AS unit_price),
    CASE WHEN ifnull(sold.unit_price, stored.unit_price) IS DISTINCT FROM stored.unit_price
        THEN 'updated' ELSE 'kept' END AS load_action
FROM dim_products stored
LEFT JOIN sold USING (product_id)
UNION ALL
SELECT *, 'inserted' FROM sold ANTI JOIN dim_products USING (product_id)
