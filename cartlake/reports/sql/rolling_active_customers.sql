WITH placed AS ($buyer_orders),
days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS activity_date FROM placed
)
SELECT activity_date, count(DISTINCT customer_id) FILTER (order_date = activity_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (order_date > activity_date - 7) AS active_7d,
       count(DISTINCT customer_id) FILTER (order_date > activity_date - 30) AS active_30d,
       count(DISTINCT customer_id) AS active_90d
FROM days LEFT JOIN placed ON order_date BETWEEN activity_date - 89 AND activity_date
GROUP BY ALL
