-- Each id of the three fact tables: its raw rows, its latest drop, its silver row as text, and its fact rows.
WITH facts AS ($fact_orders), sightings AS (
    SELECT 'orders' AS table_name, coalesce(order_id, 0) AS row_id, drop_date, NULL::VARCHAR AS silver, 0 AS fact_row
    FROM raw_orders
    UNION ALL SELECT 'order_items', coalesce(order_item_id, 0), drop_date, NULL, 0 FROM raw_order_items
    UNION ALL SELECT 'payments', coalesce(payment_id, 0), drop_date, NULL, 0 FROM raw_payments
    UNION ALL SELECT 'orders', order_id, NULL, standing::VARCHAR, 0 FROM ($silver_orders) AS standing
    UNION ALL SELECT 'order_items', order_item_id, NULL, standing::VARCHAR, 0 FROM ($silver_order_items) AS standing
    UNION ALL SELECT 'payments', payment_id, NULL, standing::VARCHAR, 0 FROM ($silver_payments) AS standing
    UNION ALL SELECT unnest(['orders', 'order_items', 'payments']), unnest([order_id, order_item_id, payment_id]),
                     NULL, NULL, 1
    FROM facts
)
SELECT table_name, row_id, count(drop_date) AS raw_rows, max(drop_date) AS last_drop, max(silver) AS silver,
       sum(fact_row)::BIGINT AS fact_rows
FROM sightings
GROUP BY ALL
