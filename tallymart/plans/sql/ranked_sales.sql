SELECT * EXCLUDE (loaded_at),
    row_number() OVER (PARTITION BY order_id ORDER BY ${sale_precedence}) AS row_num,
    count(*) OVER (PARTITION BY order_id) AS copies
FROM ${repaired_sales}
