SELECT * EXCLUDE (drop_date), 'customers' AS source_table
FROM ($customer_versions)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY drop_date DESC, first_name, last_name, email, join_date
) = 1
