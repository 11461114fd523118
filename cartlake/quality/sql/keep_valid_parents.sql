SELECT *
FROM (
    SELECT 'order_items' AS child_table, order_item_id AS child_id, order_id, price AS amount, drop_date
    FROM raw_order_items
    UNION ALL
    SELECT 'payments', payment_id, order_id, payment_amount, drop_date FROM raw_payments
)
WHERE order_id IN (SELECT order_id FROM ($quarantine_orders) WHERE NOT is_dirty)
