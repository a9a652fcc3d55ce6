WITH resent AS (
    SELECT DISTINCT ON (order_id, product_id) *
    FROM ${repaired_sales}
    ORDER BY loaded_at DESC, order_quantity, total_price, discount, return_status
)
SELECT stored.* EXCLUDE (order_quantity, total_price, discount, return_status),
    resent.order_quantity, resent.total_price, resent.discount, resent.return_status,
    CASE WHEN resent.order_quantity IS DISTINCT FROM stored.order_quantity
        OR resent.total_price IS DISTINCT FROM stored.total_price
        OR resent.discount IS DISTINCT FROM stored.discount
        OR resent.return_status IS DISTINCT FROM stored.return_status
        THEN 'updated' ELSE 'confirmed' END AS load_action
FROM fact_sales stored
JOIN resent USING (order_id, product_id)
UNION ALL
SELECT *, 'kept' FROM fact_sales ANTI JOIN resent USING (order_id, product_id)
