SELECT *, coalesce(payment_amount <= 0, false) AS is_dirty FROM raw_payments
