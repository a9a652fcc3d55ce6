SELECT * REPLACE (
    upper(trim(city, ' ')) AS city,
    upper(trim(state, ' ')) AS state,
    upper(trim(region, ' ')) AS region,
    upper(trim(category, ' ')) AS category,
    upper(trim(sub_category, ' ')) AS sub_category,
    upper(trim(payment_method, ' ')) AS payment_method
)
FROM ${ranked_sales}
