SELECT DISTINCT order_id, o.drop_date AS order_drop, payment_id, p.drop_date AS payment_drop, payment_amount,
       (p.drop_date - o.drop_date)::INTEGER AS wait_days
FROM raw_orders o JOIN raw_payments p USING (order_id)
WHERE payment_id IS NOT NULL AND wait_days BETWEEN -7 AND 30
