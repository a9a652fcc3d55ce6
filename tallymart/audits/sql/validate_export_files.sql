SELECT file_name, verdict, count(*) AS line_count, min(line_no) AS first_line_no
FROM ${judged_lines}
GROUP BY ALL
