WITH incomplete (table_name, incomplete_rows_written) AS (
    SELECT 'customers', count(*) FROM ($silver_customers) WHERE last_name IS NULL OR join_date IS NULL
    UNION ALL SELECT 'stores', 0
    UNION ALL SELECT 'products', count(*) FROM ($silver_products) WHERE price IS NULL
    UNION ALL SELECT 'dates', count(*) FROM ($silver_dates) WHERE date IS NULL
)
SELECT * FROM ($silver_job_counts) JOIN incomplete USING (table_name)
