-- Every raw customer row, cleaned.
WITH titled AS (
    SELECT *, list_transform(
        string_split(coalesce(customer_name, 'Na'), ' '), lambda word: upper(word[1]) || lower(word[2:])
    ) AS words
    FROM raw_customers
), parts AS (
    SELECT *, words[1] AS first_name,
           CASE WHEN len(words) > 1 THEN array_to_string(words[2:], ' ') END AS last_name
    FROM titled
)
SELECT coalesce(customer_id, 0) AS customer_id, first_name, last_name,
       CASE WHEN replace(last_name, ' ', '') <> '' THEN first_name || ' ' || last_name ELSE first_name END AS full_name,
       lower(coalesce(email, 'Na')) AS email, $date(join_date) AS join_date, drop_date
FROM parts
