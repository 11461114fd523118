$landed_tables
SELECT layer, table_name, sum(n)::BIGINT AS row_count, count(key_value) AS distinct_keys,
       sum(if(key_value IS NULL, n, 0))::BIGINT AS null_keys
FROM ($key_counts)
GROUP BY ALL
