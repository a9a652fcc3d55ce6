SELECT DISTINCT order_date, delivery_date, year(order_date)::INTEGER AS year,
    month(order_date)::INTEGER AS month, quarter(order_date)::INTEGER AS quarter
FROM ${clean_sales}
