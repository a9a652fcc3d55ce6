SELECT table_name, key_value,
    CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem,
    count(*) AS row_count
FROM ${star_keys}
GROUP BY table_name, key_value
HAVING key_value IS NULL OR row_count > 1
