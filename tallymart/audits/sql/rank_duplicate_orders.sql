SELECT * EXCLUDE (copies)
FROM ${ranked_sales}
WHERE copies > 1 AND order_id IS NOT NULL
