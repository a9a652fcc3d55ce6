WITH sold AS (
    SELECT product_id, category, year, ifnull(sum(order_quantity), 0) AS units,
        ifnull(sum(total_price) FILTER (order_quantity IS NOT NULL), 0) AS counted,
        sum(total_price) AS gross, sum(net_revenue) AS net
    FROM ${sales_view}
    WHERE total_price IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT ifnull(later.category, earlier.category) AS category,
        ifnull(later.year, earlier.year + 1) AS year, earlier.net AS earlier_net,
        later.net AS later_net, later.gross - earlier.gross AS gross_change,
        later.counted - earlier.counted AS counted_change,
        (later.units - earlier.units) * coalesce(
            earlier.counted / nullif(earlier.units, 0), later.counted / nullif(later.units, 0), 0
        ) AS volume
    FROM sold later
    FULL JOIN sold earlier ON later.product_id = earlier.product_id AND later.year = earlier.year + 1
)
SELECT category, year, ifnull(sum(earlier_net), 0) AS previous_net,
    ifnull(sum(volume), 0) AS volume_effect,
    ifnull(sum(counted_change - volume), 0) AS price_effect,
    ifnull(sum(gross_change - counted_change), 0) AS uncounted_effect,
    ifnull(sum(later_net - earlier_net - gross_change), 0) AS discount_effect,
    ifnull(sum(later_net) FILTER (earlier_net IS NULL), 0) AS new_products,
    ifnull(sum(-earlier_net) FILTER (later_net IS NULL), 0) AS dropped_products,
    ifnull(sum(later_net), 0) AS net_revenue
FROM compared
WHERE year > (SELECT min(year) FROM sold) AND year <= (SELECT max(year) FROM sold)
GROUP BY category, year
