SELECT * EXCLUDE (row_num, copies)
FROM ${standardised_sales}
WHERE row_num = 1 OR order_id IS NULL
