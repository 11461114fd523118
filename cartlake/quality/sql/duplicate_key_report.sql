WITH delivered (table_name, key_value, content, drop_date) AS (
    SELECT 'customers', customer_id::VARCHAR, [customer_name, email, join_date], drop_date FROM raw_customers
    UNION ALL SELECT 'products', product_id, [product_name, category, price::VARCHAR], drop_date FROM raw_products
    UNION ALL SELECT 'dates', date, [date_id::VARCHAR, day_of_week, month, year::VARCHAR], drop_date FROM raw_dates
    UNION ALL SELECT 'orders', order_id, [order_date, customer_id::VARCHAR, total_amount::VARCHAR], drop_date
        FROM raw_orders
    UNION ALL SELECT 'order_items', order_item_id,
                     [order_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR, price::VARCHAR], drop_date
              FROM raw_order_items
    UNION ALL SELECT 'payments', payment_id, [order_id::VARCHAR, payment_date, payment_amount::VARCHAR], drop_date
              FROM raw_payments
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS versions,
       min(drop_date) AS first_drop, max(drop_date) AS last_drop
FROM delivered
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
