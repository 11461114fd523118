WITH received AS (
    SELECT order_id, payment_date,
           sum(payment_amount::DECIMAL(18, 2)) OVER (PARTITION BY order_id ORDER BY payment_date) AS so_far
    FROM ($silver_payments) WHERE payment_date <= '2023-12-31'
), outcomes AS (
    SELECT order_id, order_date, min(payment_date) FILTER (so_far >= total_amount::DECIMAL(18, 2)) AS paid_on
    FROM ($silver_orders) LEFT JOIN received USING (order_id)
    WHERE order_id <> 0 AND total_amount > 0 AND order_date <= '2023-12-31'
    GROUP BY ALL
), exits AS (
    SELECT date_trunc('quarter', order_date)::DATE AS quarter_start,
           greatest(coalesce(paid_on, DATE '2023-12-31') - order_date, 0)::INTEGER AS days,
           count(paid_on) AS paid, count(*) - count(paid_on) AS still_open
    FROM outcomes GROUP BY ALL
), watched AS (
    SELECT *, (sum(paid + still_open) OVER (PARTITION BY quarter_start ORDER BY days DESC))::BIGINT AS waiting
    FROM exits
)
SELECT *, 1 - product(1 - paid / waiting) OVER (PARTITION BY quarter_start ORDER BY days) AS paid_share FROM watched
