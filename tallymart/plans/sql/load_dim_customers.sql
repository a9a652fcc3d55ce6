SELECT *, 'kept' AS load_action
FROM dim_customers
WHERE customer_id <> 'Unknown'
UNION ALL
SELECT sold.*,
    CASE
        WHEN stored.customer_id IS NULL THEN 'inserted'
        WHEN stored.customer_name = 'Unknown Customer'
            AND coalesce(stored.city, stored.state, stored.region) IS NULL THEN 'kept'
        ELSE 'updated'
    END
FROM ${sold_customers} sold
LEFT JOIN dim_customers stored ON stored.customer_id = sold.customer_id
WHERE stored.customer_id IS NULL OR sold.customer_id = 'Unknown'
