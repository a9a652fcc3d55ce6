WITH products AS (
    SELECT category, product_id, ifnull(sum(net_revenue), 0) AS net_revenue
    FROM ${sales_view}
    GROUP BY ALL
),
placed AS (
    SELECT category, row_number() OVER best_first AS place, product_id, net_revenue,
        sum(greatest(net_revenue, 0)) OVER best_first - net_revenue AS betters,
        sum(greatest(net_revenue, 0)) OVER (PARTITION BY category) AS whole
    FROM products
    WINDOW best_first AS (PARTITION BY category ORDER BY net_revenue DESC, product_id)
)
SELECT category, place, product_id, net_revenue,
    CASE WHEN net_revenue <= 0 THEN 'C'
        WHEN 100 * betters < 80 * whole THEN 'A'
        WHEN 100 * betters < 95 * whole THEN 'B'
        ELSE 'C' END AS abc_class
FROM placed
