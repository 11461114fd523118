SELECT order_id, $date(order_date) AS order_date, customer_id, total_amount FROM raw_orders
