SELECT customer_id, customer_name,
       array_to_string(list_transform(string_split(customer_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')
           AS titled_name
FROM raw_customers
