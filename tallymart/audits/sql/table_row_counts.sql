SELECT table_name, finding_count AS row_count
FROM ${audit_star}
WHERE check_name = 'row_count'
