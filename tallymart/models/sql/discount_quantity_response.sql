SELECT category, count(*) AS sale_count,
    CASE WHEN count(DISTINCT depth) > 1 THEN regr_slope(order_quantity, depth) END AS slope,
    CASE WHEN count(DISTINCT depth) > 1 THEN regr_intercept(order_quantity, depth) END AS intercept,
    CASE WHEN count(DISTINCT depth) > 1 AND count(DISTINCT order_quantity) > 1
        THEN regr_r2(order_quantity, depth) END AS r_squared
FROM (SELECT *, ifnull(discount, 0) AS depth FROM ${sales_view})
WHERE order_quantity IS NOT NULL
GROUP BY category
