WITH totals AS (
    SELECT layer, table_name, column_name,
           count(key_value) FILTER (n > 1) AS "unique", sum(if(key_value IS NULL, n, 0))::BIGINT AS not_null
    FROM ($key_counts)
    GROUP BY ALL
)
SELECT *, failures = 0 AS passed FROM totals UNPIVOT (failures FOR check_name IN ("unique", not_null))
