WITH seen (day) AS (SELECT $date(order_date) FROM raw_orders UNION SELECT $date(payment_date) FROM raw_payments),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM seen)
SELECT * FROM ($calendar_columns)
