$landed_tables
SELECT * EXCLUDE (drop_date)
         REPLACE (order_date::DATE AS order_date, payment_date::DATE AS payment_date)
         RENAME (file_path AS source_file)
FROM (
    SELECT 'orders' AS source_table, * FROM raw_orders
    UNION ALL BY NAME SELECT 'order_items' AS source_table, * FROM raw_order_items
    UNION ALL BY NAME SELECT 'payments' AS source_table, * FROM raw_payments
)
