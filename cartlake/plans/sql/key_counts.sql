-- Rows per business key in both layers. A table without rows has one entry with a count of 0.
WITH keys (layer, table_name, key_value) AS (
    SELECT 'bronze', 'customers', customer_id::VARCHAR FROM raw_customers
    UNION ALL SELECT 'bronze', 'products', product_id FROM raw_products
    UNION ALL SELECT 'bronze', 'dates', date FROM raw_dates
    UNION ALL SELECT 'bronze', 'orders', order_id FROM raw_orders
    UNION ALL SELECT 'bronze', 'order_items', order_item_id FROM raw_order_items
    UNION ALL SELECT 'bronze', 'payments', payment_id FROM raw_payments
    UNION ALL SELECT 'silver', source_table, customer_id FROM ($silver_customers)
    UNION ALL SELECT 'silver', source_table, product_id FROM ($silver_products)
    UNION ALL SELECT 'silver', source_table, date::VARCHAR FROM ($silver_dates)
    UNION ALL SELECT 'silver', source_table, order_id FROM ($silver_orders)
    UNION ALL SELECT 'silver', source_table, order_item_id FROM ($silver_order_items)
    UNION ALL SELECT 'silver', source_table, payment_id FROM ($silver_payments)
), declared AS (
    SELECT unnest(['bronze', 'silver']) AS layer, *
    FROM (VALUES ('customers', 'customer_id'), ('products', 'product_id'), ('dates', 'date'), ('orders', 'order_id'),
                 ('order_items', 'order_item_id'), ('payments', 'payment_id')) AS t (table_name, column_name)
)
SELECT layer, table_name, column_name, key_value, count(keys.layer) AS n
FROM declared LEFT JOIN keys USING (layer, table_name)
GROUP BY ALL
