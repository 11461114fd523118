SELECT order_date, count(*) AS order_count, count(*) FILTER (customer_id = 0) AS guest_orders,
       sum(total_amount::DECIMAL(18, 2))::DECIMAL(18, 2) AS order_amount
FROM ($silver_orders)
WHERE order_date IS NOT NULL
GROUP BY ALL
