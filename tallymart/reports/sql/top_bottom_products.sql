WITH products AS (
    SELECT category, product_id, product_name, sum(net_revenue) AS net_revenue,
        100 * (sum(total_price - net_revenue) / nullif(sum(total_price), 0)) AS discount_pct,
        sum(profit) AS profit
    FROM ${sales_view}
    GROUP BY ALL
),
placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY category ORDER BY profit DESC, product_id) AS top,
        row_number() OVER (PARTITION BY category ORDER BY profit, product_id) AS bottom
    FROM products
    WHERE profit IS NOT NULL
)
SELECT category, name AS side, value::INTEGER AS place, product_id, product_name, net_revenue,
    discount_pct, profit
FROM (UNPIVOT placed ON top, bottom)
WHERE value <= 5
