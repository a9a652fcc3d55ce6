SELECT * EXCLUDE (row_num, copies)
FROM ${standardised_sales}
WHERE copies = 1 OR order_id IS NULL
