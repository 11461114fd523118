WITH items AS (
    SELECT order_id, count(*) AS n, sum(item_total::DECIMAL(18, 2)) AS amount FROM ($silver_order_items) GROUP BY ALL
), paid AS (
    SELECT order_id, count(*) AS n, sum(payment_amount::DECIMAL(18, 2)) AS amount,
           max(payment_date) AS last_payment_date
    FROM ($silver_payments) GROUP BY ALL
), figures AS (
    SELECT order_id, customer_id, order_date, total_amount::DECIMAL(18, 2) AS total_amount,
           coalesce(items.n, 0) AS item_count, coalesce(items.amount, 0)::DECIMAL(18, 2) AS items_amount,
           coalesce(paid.n, 0) AS payment_count, coalesce(paid.amount, 0)::DECIMAL(18, 2) AS paid_amount,
           last_payment_date
    FROM ($silver_orders) LEFT JOIN items USING (order_id) LEFT JOIN paid USING (order_id)
)
SELECT *, items_amount = total_amount AS items_match, (total_amount - paid_amount)::DECIMAL(18, 2) AS balance,
       CASE WHEN balance = 0 THEN 'settled' WHEN balance < 0 THEN 'overpaid'
            WHEN paid_amount <= 0 THEN 'unpaid' ELSE 'part_paid' END AS status
FROM figures
