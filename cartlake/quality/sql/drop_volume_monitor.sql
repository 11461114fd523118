WITH drops (table_name, drop_date) AS (
    SELECT 'orders', drop_date FROM raw_orders
    UNION ALL SELECT 'order_items', drop_date FROM raw_order_items
    UNION ALL SELECT 'payments', drop_date FROM raw_payments
), days AS (
    SELECT table_name, unnest(generate_series(min(drop_date), max(drop_date), INTERVAL 1 DAY))::DATE AS drop_date
    FROM drops GROUP BY table_name
), daily AS (
    SELECT table_name, drop_date, count(drops.drop_date) AS row_count
    FROM days LEFT JOIN drops USING (table_name, drop_date) GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER w = 28 THEN median(row_count) OVER w END AS usual_count,
       CASE WHEN row_count = 0 THEN 'missing' WHEN usual_count IS NULL THEN 'warming_up'
            WHEN row_count > 1.75 * usual_count THEN 'high'
            WHEN row_count < usual_count / 2 THEN 'low' ELSE 'ok' END AS status
FROM daily
WINDOW w AS (PARTITION BY table_name ORDER BY drop_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
