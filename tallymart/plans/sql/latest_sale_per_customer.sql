SELECT *
FROM ${clean_sales}
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id ORDER BY order_date DESC, order_id NULLS LAST, ${sale_precedence}
)
