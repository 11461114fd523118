$landed_tables
SELECT * REPLACE (order_date::DATE AS order_date) RENAME (file_path AS source_file) FROM raw_orders
