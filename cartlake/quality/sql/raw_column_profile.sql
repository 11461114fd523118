WITH cells AS (
    SELECT 'customers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dates' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_dates) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payments' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_payments) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'customers' AS table_name, * FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'products' AS table_name, * FROM (DESCRIBE raw_products)
    UNION ALL SELECT 'dates' AS table_name, * FROM (DESCRIBE raw_dates)
    UNION ALL SELECT 'orders' AS table_name, * FROM (DESCRIBE raw_orders)
    UNION ALL SELECT 'order_items' AS table_name, * FROM (DESCRIBE raw_order_items)
    UNION ALL SELECT 'payments' AS table_name, * FROM (DESCRIBE raw_payments)
), counts AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       min(try_cast(value AS DOUBLE)) FILTER (column_type <> 'VARCHAR') AS min_number,
       max(try_cast(value AS DOUBLE)) FILTER (column_type <> 'VARCHAR') AS max_number,
       (max(length(value)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_length
FROM declared LEFT JOIN counts USING (table_name, column_name)
WHERE column_name <> 'drop_date'
GROUP BY ALL
