WITH raw_sales AS (
    SELECT * REPLACE (
        upper(rtrim(order_id, ' ')) AS order_id,
        nullif(upper(rtrim(customer_id, ' ')), 'UNKNOWN') AS customer_id,
        upper(rtrim(product_id, ' ')) AS product_id,
        upper(rtrim(salesperson_id, ' ')) AS salesperson_id
    )
    FROM one_extract
)
SELECT * REPLACE (
    strftime(order_date, '%d-%m-%Y') AS order_date,
    strftime(delivery_date, '%d-%m-%Y') AS delivery_date
), NULL AS loaded_at
FROM ${clean_sales_purge}
