WITH sold AS ($silver_orders),
days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM sold
)
SELECT order_date,
       CASE WHEN d.date IS NULL THEN 'missing'
            WHEN concat_ws(' ', d.day_of_week, d.month, d.year) = lower(strftime(order_date, '%A %B %Y')) THEN 'ok'
            ELSE 'wrong' END AS status,
       count(order_id) AS order_count, coalesce(sum(total_amount::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS order_amount
FROM days LEFT JOIN sold USING (order_date) LEFT JOIN ($silver_dates) AS d ON d.date = order_date
GROUP BY ALL
