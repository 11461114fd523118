WITH delivered (table_name, content, drop_date) AS (
    SELECT 'orders', (order_id, order_date, customer_id, total_amount::DECIMAL(18, 2))::VARCHAR, drop_date
    FROM raw_orders
    UNION ALL
    SELECT 'order_items', (order_item_id, order_id, product_id, quantity, price::DECIMAL(18, 2))::VARCHAR, drop_date
    FROM raw_order_items
    UNION ALL
    SELECT 'payments', (payment_id, order_id, payment_date, payment_amount::DECIMAL(18, 2))::VARCHAR, drop_date
    FROM raw_payments
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, content, drop_date) AS copy_no,
           dense_rank() OVER (PARTITION BY table_name, content ORDER BY drop_date) AS drop_no
    FROM delivered
)
SELECT table_name, drop_date, count(*) AS row_count, count(*) FILTER (copy_no = 1 AND drop_no = 1) AS new_rows,
       count(*) FILTER (copy_no = 1 AND drop_no > 1) AS resent_rows, count(*) FILTER (copy_no > 1) AS copied_rows,
       2 * new_rows <= row_count AS is_repeated
FROM numbered
GROUP BY table_name, drop_date
