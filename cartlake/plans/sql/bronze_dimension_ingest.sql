$landed_tables
SELECT * EXCLUDE (drop_date) RENAME (file_path AS source_file)
FROM (
    SELECT 'customers' AS source_table, * FROM raw_customers
    UNION ALL BY NAME SELECT 'products' AS source_table, * FROM raw_products
    UNION ALL BY NAME SELECT 'dates' AS source_table, * FROM raw_dates
)
