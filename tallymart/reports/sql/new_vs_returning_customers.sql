WITH months AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month_start,
        sum(net_revenue) AS net_revenue
    FROM ${purchase_history}
    GROUP BY ALL
)
SELECT months.month_start,
    CASE WHEN earlier.month_start IS NULL THEN 'new'
        WHEN earlier.month_start + INTERVAL 6 MONTH < months.month_start THEN 'won_back'
        ELSE 'retained' END AS standing,
    count(*) AS customer_count, sum(months.net_revenue) AS net_revenue
FROM months
ASOF LEFT JOIN months earlier
    ON months.customer_id = earlier.customer_id AND months.month_start > earlier.month_start
GROUP BY ALL
