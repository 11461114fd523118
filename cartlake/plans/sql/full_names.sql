SELECT *, CASE WHEN replace(last_name, ' ', '') <> '' THEN customer_name ELSE first_name END AS full_name
FROM ($name_parts)
