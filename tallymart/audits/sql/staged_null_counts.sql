UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ${stage_raw_sales})
ON COLUMNS(*) INTO NAME column_name VALUE null_count
