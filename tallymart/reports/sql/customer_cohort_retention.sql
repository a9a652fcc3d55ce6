WITH visits AS (
    SELECT customer_id, order_date,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM ${purchase_history}
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention
FROM visits
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
