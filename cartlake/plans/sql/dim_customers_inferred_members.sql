WITH inferred AS (
    (
        WITH raw_customers AS (FROM main.raw_customers WHERE drop_date <= '2023-06-30'),
             raw_orders AS (FROM main.raw_orders WHERE drop_date <= '2023-06-30')
        SELECT customer_id FROM ($silver_orders) EXCEPT SELECT customer_id FROM ($silver_customers)
    )
    UNION (SELECT customer_id FROM ($silver_orders) EXCEPT SELECT customer_id FROM ($silver_customers))
)
SELECT customer_id, coalesce(full_name, 'Na') AS full_name, coalesce(email, 'na') AS email, join_date,
       delivered.customer_id IS NULL AS is_inferred, inferred.customer_id IS NOT NULL AS was_inferred
FROM ($silver_customers) AS delivered FULL JOIN inferred USING (customer_id)
