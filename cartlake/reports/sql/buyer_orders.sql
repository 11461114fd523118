-- The dated orders of known customers.
SELECT *, total_amount::DECIMAL(18, 2) AS amount FROM ($silver_orders) WHERE order_date IS NOT NULL AND customer_id <> 0
