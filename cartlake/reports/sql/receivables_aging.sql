WITH billed AS (FROM ($silver_orders) WHERE order_date IS NOT NULL AND order_id <> 0),
ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH
    ))) AS month_end
    FROM billed
), balances AS (
    SELECT month_end, month_end - order_date AS age,
           total_amount::DECIMAL(18, 2) - coalesce(sum(payment_amount::DECIMAL(18, 2)), 0) AS balance
    FROM ends
    JOIN billed ON order_date <= month_end
    LEFT JOIN ($silver_payments) AS p ON p.order_id = billed.order_id AND payment_date <= month_end
    GROUP BY month_end, billed.order_id, order_date, total_amount
)
SELECT month_end,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' ELSE '91+' END AS age_bucket,
       count(*) AS open_orders, sum(balance)::DECIMAL(18, 2) AS open_amount
FROM balances
WHERE balance > 0
GROUP BY ALL
