WITH placed AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, order_date) AS months_since
    FROM ($buyer_orders)
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(order_date) FROM placed))))::INTEGER
               AS months_since
    FROM placed GROUP BY cohort_month
), monthly AS (
    SELECT grid.*, count(DISTINCT customer_id) AS active_customers,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS order_amount
    FROM grid LEFT JOIN placed USING (cohort_month, months_since) GROUP BY ALL
)
SELECT *, active_customers / cohort_size AS retention,
       (sum(order_amount) OVER (PARTITION BY cohort_month ORDER BY months_since))::DECIMAL(18, 2) AS cumulative_amount
FROM monthly
