SELECT table_name, sum(if(layer = 'bronze', n, 0))::BIGINT AS rows_read,
       sum(if(layer = 'silver', n, 0))::BIGINT AS rows_written
FROM ($key_counts)
GROUP BY ALL
