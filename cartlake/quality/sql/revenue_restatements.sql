WITH month_ends AS (SELECT DISTINCT last_day(drop_date) AS reported_on FROM raw_orders),
standing AS (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month,
           drop_date = max(drop_date) OVER (PARTITION BY reported_on, order_id) AS stands
    FROM month_ends JOIN ($orders_per_drop) ON drop_date <= reported_on
), reported AS (
    SELECT order_month, reported_on, count(*) FILTER (stands) AS order_count,
           sum(if(stands, total_amount, 0)::DECIMAL(18, 2))::DECIMAL(18, 2) AS order_amount
    FROM standing WHERE order_month IS NOT NULL GROUP BY ALL
)
SELECT *, order_count - lag(order_count, 1, 0) OVER w AS count_change,
       (order_amount - lag(order_amount, 1, 0) OVER w)::DECIMAL(18, 2) AS amount_change
FROM reported
WINDOW w AS (PARTITION BY order_month ORDER BY reported_on)
QUALIFY count_change <> 0 OR amount_change <> 0
