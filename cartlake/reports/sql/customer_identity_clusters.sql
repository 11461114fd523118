WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
    FROM raw_customers WHERE customer_id IS NOT NULL AND email LIKE '%@%'
), reach (customer_id, other) AS (
    SELECT customer_id, customer_id FROM raw_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT reach.customer_id, b.customer_id FROM reach JOIN uses a ON a.customer_id = other JOIN uses b USING (address)
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
