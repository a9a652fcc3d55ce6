SELECT (SELECT count(*) FROM raw_sales) AS rows_before, count(*) AS rows_after
FROM ${clean_sales}
