SELECT year, sum(total_price) AS revenue,
    sum(total_price::DECIMAL(20, 2) * ifnull(discount, 0)) AS discount_amount,
    100 * (discount_amount / nullif(revenue, 0)) AS discount_pct
FROM ${sales_view}
GROUP BY year
