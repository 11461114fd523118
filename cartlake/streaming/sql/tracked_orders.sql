SELECT * EXCLUDE (source_table)
FROM ($silver_orders)
JOIN (
    SELECT coalesce(order_id, 0) AS order_id, min(drop_date) AS first_drop, max(drop_date) AS last_drop,
           count(*) AS rows_seen
    FROM raw_orders GROUP BY 1
) USING (order_id)
