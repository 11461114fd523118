SELECT table_name, if(sum(n) > 0, 'written', 'skipped') AS status,
       sum(if(layer = 'bronze', n, 0))::BIGINT AS rows_read,
       sum(if(layer = 'bronze' AND key_value IS NULL, n, 0))::BIGINT AS null_keys_read,
       sum(if(layer = 'silver', n, 0))::BIGINT AS rows_written
FROM (FROM ($key_counts) UNION ALL BY NAME SELECT unnest(['stores', 'shipments']) AS table_name, 0 AS n)
GROUP BY ALL
