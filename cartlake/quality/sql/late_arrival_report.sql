WITH delivered (table_name, id, day, drop_date) AS (
    SELECT 'orders', order_id, $date(order_date), drop_date FROM raw_orders
    UNION ALL SELECT 'payments', payment_id, $date(payment_date), drop_date FROM raw_payments
), delays AS (
    SELECT table_name, day, min(drop_date) - day AS delay
    FROM delivered WHERE id IS NOT NULL AND day IS NOT NULL GROUP BY table_name, id, day
)
SELECT table_name, date_trunc('month', day)::DATE AS month_start, count(*) AS event_count,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay IN (0, 1)) AS on_time,
       count(*) FILTER (delay BETWEEN 2 AND 7) AS late_week, count(*) FILTER (delay BETWEEN 8 AND 30) AS late_month,
       count(*) FILTER (delay > 30) AS late_longer, max(delay)::INTEGER AS max_delay_days
FROM delays
GROUP BY ALL
