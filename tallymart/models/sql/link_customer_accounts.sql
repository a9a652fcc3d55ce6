WITH RECURSIVE bookings AS (
    SELECT DISTINCT order_id, product_id, order_date, customer_id
    FROM raw_sales
    WHERE lower(trim(customer_id, ' ')) NOT IN ('', 'unknown')
),
links AS (
    SELECT DISTINCT one.customer_id, other.customer_id AS linked_id
    FROM bookings one
    JOIN bookings other USING (order_id, product_id, order_date)
),
reach (customer_id, reached_id) AS (
    SELECT customer_id, customer_id FROM bookings
    UNION
    SELECT reach.customer_id, links.linked_id
    FROM reach
    JOIN links ON links.customer_id = reach.reached_id
)
SELECT customer_id, min(reached_id) AS buyer_id, count(*) AS account_count
FROM reach
GROUP BY ALL
