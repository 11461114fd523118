WITH named (child_table, parent_table, key, day) AS (
    SELECT 'order_items', 'orders', order_id, min(drop_date) FROM raw_order_items GROUP BY ALL
    UNION ALL SELECT 'payments', 'orders', order_id, min(drop_date) FROM raw_payments GROUP BY ALL
    UNION ALL SELECT 'order_items', 'products', product_id, min(drop_date) FROM raw_order_items GROUP BY ALL
    UNION ALL SELECT 'orders', 'customers', customer_id, min(drop_date) FROM raw_orders GROUP BY ALL
), delivered (parent_table, key, day) AS (
    SELECT 'orders', order_id, min(drop_date) FROM raw_orders GROUP BY ALL
    UNION ALL SELECT 'products', product_id, min(drop_date) FROM raw_products GROUP BY ALL
    UNION ALL SELECT 'customers', customer_id, min(drop_date) FROM raw_customers GROUP BY ALL
), links (child_table, parent_table) AS (
    VALUES ('order_items', 'orders'), ('payments', 'orders'), ('order_items', 'products'), ('orders', 'customers')
), waits AS (
    SELECT child_table, parent_table, key, (delivered.day - named.day)::INTEGER AS wait
    FROM links LEFT JOIN named USING (child_table, parent_table) LEFT JOIN delivered USING (parent_table, key)
)
SELECT child_table, parent_table, count(key) AS named_keys, count(*) FILTER (wait <= 0) AS in_time,
       count(*) FILTER (wait BETWEEN 1 AND 7) AS within_week, count(*) FILTER (wait BETWEEN 8 AND 30) AS within_month,
       count(*) FILTER (wait > 30) AS later, count(key) - count(wait) AS never,
       max(wait) FILTER (wait > 0) AS max_wait_days
FROM waits
GROUP BY ALL
