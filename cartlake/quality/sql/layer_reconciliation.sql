WITH fact AS ($fact_orders),
repeated (table_name, id, amount) AS (
    SELECT 'orders', order_id, order_total_amount FROM fact
    UNION ALL SELECT 'order_items', order_item_id, order_item_total_amount FROM fact
    UNION ALL SELECT 'payments', payment_id, payment_amount FROM fact WHERE payment_id IS NOT NULL
), layers (table_name, layer, amount) AS (
    SELECT unnest(['orders', 'order_items', 'payments']), 'none', 0::DOUBLE
    UNION ALL SELECT 'orders', 'bronze', total_amount FROM raw_orders
    UNION ALL SELECT 'order_items', 'bronze', quantity * price FROM raw_order_items
    UNION ALL SELECT 'payments', 'bronze', payment_amount FROM raw_payments
    UNION ALL SELECT source_table, 'silver', total_amount FROM ($silver_orders)
    UNION ALL SELECT source_table, 'silver', item_total FROM ($silver_order_items)
    UNION ALL SELECT source_table, 'silver', payment_amount FROM ($silver_payments)
    UNION ALL SELECT table_name, 'gold', amount FROM (SELECT DISTINCT * FROM repeated)
    UNION ALL SELECT table_name, 'repeated', amount FROM repeated
)
SELECT table_name,
       count(*) FILTER (layer = 'bronze') AS bronze_rows,
       sum(if(layer = 'bronze', exact, 0))::DECIMAL(18, 2) AS bronze_amount,
       count(*) FILTER (layer = 'silver') AS silver_rows,
       sum(if(layer = 'silver', exact, 0))::DECIMAL(18, 2) AS silver_amount,
       count(*) FILTER (layer = 'gold') AS gold_ids, sum(if(layer = 'gold', exact, 0))::DECIMAL(18, 2) AS gold_amount,
       sum(if(layer = 'repeated', exact, 0))::DECIMAL(18, 2) AS gold_repeated_amount
FROM (SELECT *, amount::DECIMAL(18, 2) AS exact FROM layers)
GROUP BY ALL
