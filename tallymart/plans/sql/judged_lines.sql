WITH split AS (
    SELECT *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){20}') AS well_formed,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM export_lines
)
SELECT file_name, line_no, fields,
    CASE
        WHEN ifnull(line_text, '') = '' THEN 'blank'
        WHEN line_text = 'order_id,order_date,delivery_date,customer_id,customer_name,city,state,'
            || 'region,product_id,product_name,category,sub_category,salesperson_id,'
            || 'salesperson_name,order_quantity,unit_price,total_price,discount,payment_method,'
            || 'return_status' THEN 'header'
        WHEN NOT well_formed THEN 'bad_shape'
        WHEN NOT regexp_full_match(fields[15], '-?\d+')
            OR (fields[15] IS NOT NULL AND try_cast(fields[15] AS INTEGER) IS NULL)
            OR NOT regexp_full_match(fields[16], '-?0*\d{1,8}(\.\d\d?)?')
            OR NOT regexp_full_match(fields[17], '-?0*\d{1,10}(\.\d\d?)?')
            OR NOT regexp_full_match(fields[18], '-?0*\d{1,3}(\.\d\d?)?') THEN 'bad_number'
        ELSE 'accepted'
    END AS verdict
FROM split
