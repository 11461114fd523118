WITH placed AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, nullif(customer_id, 0) AS buyer,
           total_amount::DECIMAL(18, 2) AS amount, min(month_start) OVER (PARTITION BY customer_id) AS first_month
    FROM ($silver_orders) WHERE order_date IS NOT NULL
), paid AS (
    SELECT date_trunc('month', payment_date)::DATE AS month_start, payment_amount::DECIMAL(18, 2) AS cash
    FROM ($silver_payments) WHERE payment_date IS NOT NULL
), months AS (
    SELECT month_start, count(amount) AS order_count, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS order_amount,
           sum(amount)::DOUBLE / count(amount) AS avg_order_value, count(amount) - count(buyer) AS guest_orders,
           count(DISTINCT buyer) AS buyers, count(DISTINCT buyer) FILTER (month_start = first_month) AS new_buyers,
           sum(greatest(cash, 0))::DECIMAL(18, 2) AS collected, sum(greatest(-cash, 0))::DECIMAL(18, 2) AS refunded
    FROM (FROM placed UNION ALL BY NAME FROM paid) GROUP BY ALL
)
SELECT m.*, m.order_amount::DOUBLE / p.order_amount::DOUBLE AS amount_vs_prior
FROM months m LEFT JOIN months p ON p.month_start + INTERVAL 1 MONTH = m.month_start AND p.order_amount > 0
