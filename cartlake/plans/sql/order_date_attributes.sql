WITH days AS (SELECT order_id, $date(order_date) AS day FROM raw_orders)
SELECT * FROM ($calendar_columns)
