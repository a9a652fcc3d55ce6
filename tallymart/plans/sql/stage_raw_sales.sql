SELECT * REPLACE (
    CASE WHEN regexp_full_match(order_date, ' *\d\d?-\d\d?-\d{4} *')
        AND order_date NOT LIKE '%-0000%'
        THEN try_strptime(trim(order_date, ' '), '%d-%m-%Y')::DATE END AS order_date,
    CASE WHEN regexp_full_match(delivery_date, ' *\d\d?-\d\d?-\d{4} *')
        AND delivery_date NOT LIKE '%-0000%'
        THEN try_strptime(trim(delivery_date, ' '), '%d-%m-%Y')::DATE END AS delivery_date
)
FROM raw_sales
