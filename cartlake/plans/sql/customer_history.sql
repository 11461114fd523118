WITH raw_customers AS (FROM main.raw_customers WHERE customer_id IS NOT NULL),
per_drop AS (
    FROM ($customer_versions)
    QUALIFY row_number() OVER (PARTITION BY customer_id, drop_date ORDER BY first_name, last_name, email, join_date) = 1
), starts AS (
    FROM per_drop
    QUALIFY (full_name, email, join_date)
        IS DISTINCT FROM lag((full_name, email, join_date)) OVER (PARTITION BY customer_id ORDER BY drop_date)
)
SELECT customer_id, (row_number() OVER w)::INTEGER AS version_no, full_name, email, join_date,
       drop_date AS valid_from, lead(drop_date) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY customer_id ORDER BY drop_date)
