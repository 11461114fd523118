SELECT *, NULL::VARCHAR AS customer_name FROM customer_profiles
