WITH months AS (
    SELECT category, date_trunc('month', order_date)::DATE AS month_start, sum(net_revenue) AS net
    FROM ${sales_view}
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.category, this.month_start, this.net AS net_revenue,
    sum(this.net) OVER (
        PARTITION BY this.category, year(this.month_start) ORDER BY this.month_start
    ) AS ytd_net,
    (this.net - month_ago.net) / nullif(month_ago.net, 0) AS month_growth,
    (this.net - year_ago.net) / nullif(year_ago.net, 0) AS year_growth
FROM months this
LEFT JOIN months month_ago ON month_ago.category IS NOT DISTINCT FROM this.category
    AND month_ago.month_start = this.month_start - INTERVAL 1 MONTH
LEFT JOIN months year_ago ON year_ago.category IS NOT DISTINCT FROM this.category
    AND year_ago.month_start = this.month_start - INTERVAL 12 MONTH
