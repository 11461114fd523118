WITH amounts (table_name, amount) AS (
    SELECT 'orders', sum(total_amount::DECIMAL(18, 2)) FROM ($silver_orders)
    UNION ALL SELECT 'shipments', 0
    UNION ALL SELECT 'order_items', sum(item_total::DECIMAL(18, 2)) FROM ($silver_order_items)
    UNION ALL SELECT 'payments', sum(payment_amount::DECIMAL(18, 2)) FROM ($silver_payments)
)
SELECT * EXCLUDE (amount), coalesce(amount, 0)::DECIMAL(18, 2) AS amount_written
FROM ($silver_job_counts) JOIN amounts USING (table_name)
