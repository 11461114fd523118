-- The version that stands for each order in each drop that has it.
FROM (
    SELECT coalesce(order_id, 0) AS order_id, $date(order_date) AS order_date,
           coalesce(customer_id, 0) AS customer_id, coalesce(total_amount, 0) AS total_amount, drop_date
    FROM raw_orders
)
QUALIFY row_number() OVER (PARTITION BY order_id, drop_date ORDER BY order_date, customer_id, total_amount) = 1
