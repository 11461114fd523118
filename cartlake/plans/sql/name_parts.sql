SELECT customer_id, customer_name, words[1] AS first_name,
       CASE WHEN len(words) > 1 THEN array_to_string(words[2:], ' ') END AS last_name
FROM (SELECT *, string_split(customer_name, ' ') AS words FROM raw_customers)
