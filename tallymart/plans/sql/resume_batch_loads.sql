WITH cleaned AS (
    SELECT *, date_trunc('quarter', make_timestamp(epoch_us(loaded_at)))::DATE AS batch_start
    FROM ${repaired_sales}
    QUALIFY 1 = row_number() OVER (PARTITION BY batch_start, order_id ORDER BY ${sale_precedence})
)
SELECT order_id, product_id, batch_start, customer_id, salesperson_id, order_date, order_quantity,
    total_price, discount, return_status
FROM cleaned
ANTI JOIN fact_sales USING (order_id, product_id)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY batch_start = min(batch_start) OVER (PARTITION BY order_id, product_id)
