SELECT 'keep_all' AS rule_name, count(*) AS sale_count, sum(total_price) AS revenue
FROM ${repaired_sales}
UNION ALL
SELECT 'keep_first', count(*), sum(total_price) FROM ${clean_sales}
UNION ALL
SELECT 'purge', count(*), sum(total_price) FROM ${clean_sales_purge}
UNION ALL
SELECT 'latest_per_customer', count(*), sum(total_price) FROM ${latest_sale_per_customer}
