SELECT *
FROM ($order_headers)
LEFT JOIN (
    SELECT customer_id, COLUMNS('.*_name|email|join_date') AS 'customer_\0' FROM ($silver_customers)
) USING (customer_id)
