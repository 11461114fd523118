SELECT customer_id, NULL::VARCHAR AS first_name, NULL::VARCHAR AS last_name, NULL::VARCHAR AS full_name,
       email, join_date, ingestion_timestamp, 'customers' AS source_table
FROM (
    SELECT * REPLACE (coalesce(customer_id, 0) AS customer_id, coalesce(lower(email), 'na') AS email)
    FROM customer_profiles
)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC, email, join_date) = 1
