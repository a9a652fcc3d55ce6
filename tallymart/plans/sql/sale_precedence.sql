-- A row's rank within its order. Nulls inside a row value sort last.
row(customer_id, order_date, delivery_date, customer_name, city, state, region, product_id,
    product_name, category, sub_category, salesperson_id, salesperson_name, order_quantity,
    unit_price, total_price, discount, payment_method, return_status)
