WITH last_drop AS (SELECT DATE '2023-06-30')
SELECT * FROM ($order_headers)
WHERE order_date > (SELECT coalesce(max(order_date), DATE '1900-01-01') FROM ($fact_orders_as_of))
