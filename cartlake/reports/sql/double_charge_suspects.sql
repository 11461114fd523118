SELECT * EXCLUDE (source_table), lag(payment_id) OVER w AS previous_payment_id,
       (payment_date - lag(payment_date) OVER w)::INTEGER AS gap_days
FROM ($silver_payments)
WHERE payment_amount > 0 AND payment_date IS NOT NULL AND payment_id <> 0 AND order_id <> 0
WINDOW w AS (PARTITION BY order_id, payment_amount ORDER BY payment_date, payment_id)
QUALIFY gap_days <= 3
