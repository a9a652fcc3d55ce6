SELECT year, sum(profit) AS profit, sum(total_price - net_revenue) AS discount_amount,
    sum(total_price - order_quantity * unit_cost::DECIMAL(20, 4)) AS profit_before_discount
FROM ${sales_view}
GROUP BY ALL
