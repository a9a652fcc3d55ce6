SELECT unnest(['revenue', 'net_revenue', 'profit']) AS measure,
    unnest([sum(total_price)::DECIMAL(38, 4), sum(net_revenue), sum(profit)]) AS amount
FROM ${sales_view}
