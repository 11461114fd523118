WITH waiting AS (
    SELECT order_id, min(drop_date) AS first_drop, first_drop + 30 AS deadline
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT * FROM waiting
WHERE deadline < (SELECT max(drop_date) FROM (SELECT drop_date FROM raw_orders UNION SELECT drop_date
    FROM raw_payments))
  AND NOT EXISTS (FROM raw_payments p WHERE p.order_id = waiting.order_id AND payment_amount > 0
      AND drop_date <= deadline)
