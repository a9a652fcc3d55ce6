SELECT file_name, fields[1] AS order_id, fields[2] AS order_date, fields[3] AS delivery_date,
    fields[4] AS customer_id, fields[5] AS customer_name, fields[6] AS city, fields[7] AS state,
    fields[8] AS region, fields[9] AS product_id, fields[10] AS product_name,
    fields[11] AS category, fields[12] AS sub_category, fields[13] AS salesperson_id,
    fields[14] AS salesperson_name, fields[15]::INTEGER AS order_quantity,
    fields[16]::DECIMAL(10, 2) AS unit_price, fields[17]::DECIMAL(12, 2) AS total_price,
    fields[18]::DECIMAL(5, 2) AS discount, fields[19] AS payment_method, fields[20] AS return_status
FROM ${judged_lines}
WHERE verdict = 'accepted'
