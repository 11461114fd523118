WITH items AS (
    FROM ($item_versions)
    QUALIFY row_number() OVER (PARTITION BY order_item_id, drop_date ORDER BY order_id, product_id, quantity, price) = 1
), receipts AS (
    FROM (
        SELECT coalesce(payment_id, 0) AS payment_id, coalesce(order_id, 0) AS order_id,
               $date(payment_date) AS payment_date, coalesce(payment_amount, 0) AS payment_amount, drop_date
        FROM raw_payments
    )
    QUALIFY row_number() OVER (PARTITION BY payment_id, drop_date ORDER BY order_id, payment_date, payment_amount) = 1
), cells (table_name, key, drop_date, column_name, value) AS (
    SELECT 'orders', order_id, drop_date, unnest(['order_date', 'customer_id', 'total_amount']),
           unnest([order_date::VARCHAR, customer_id::VARCHAR, total_amount::DECIMAL(18, 2)::VARCHAR])
    FROM ($orders_per_drop)
    UNION ALL
    SELECT 'order_items', order_item_id, drop_date,
           unnest(['order_id', 'product_id', 'quantity', 'price', 'item_total']),
           unnest([order_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR, price::DECIMAL(18, 2)::VARCHAR,
                   (quantity * price::DECIMAL(18, 2))::VARCHAR])
    FROM items
    UNION ALL
    SELECT 'payments', payment_id, drop_date, unnest(['order_id', 'payment_date', 'payment_amount']),
           unnest([order_id::VARCHAR, payment_date::VARCHAR, payment_amount::DECIMAL(18, 2)::VARCHAR])
    FROM receipts
), changes AS (
    SELECT *, drop_date - first(drop_date) OVER w AS age
    FROM cells
    WINDOW w AS (PARTITION BY table_name, key, column_name ORDER BY drop_date)
    QUALIFY age > 0 AND value IS DISTINCT FROM lag(value) OVER w
)
SELECT table_name, column_name, count(*) AS corrections, count(DISTINCT key) AS corrected_keys,
       avg(age) AS avg_days_after, max(age)::INTEGER AS max_days_after
FROM changes
GROUP BY ALL
