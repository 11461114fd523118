SELECT * EXCLUDE (drop_date), 'payments' AS source_table
FROM (
    SELECT coalesce(payment_id, 0) AS payment_id, coalesce(order_id, 0) AS order_id,
           $date(payment_date) AS payment_date, coalesce(payment_amount, 0) AS payment_amount, drop_date
    FROM raw_payments
)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY drop_date DESC, order_id, payment_date, payment_amount) = 1
