SELECT customer_id, first_name, last_name, email, join_date, drop_date FROM ($customer_versions)
