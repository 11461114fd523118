SELECT *, $date(order_date) AS parsed_date FROM raw_orders
