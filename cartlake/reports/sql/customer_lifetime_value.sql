WITH placed AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM ($silver_orders)
), ordered AS (
    SELECT customer_id, count(*) AS n, sum(total_amount::DECIMAL(18, 2)) AS billed, min(order_date) AS first_order_date,
           max(order_date) AS last_order_date, max(nullif(gap, 0))::INTEGER AS longest_gap_days
    FROM placed GROUP BY ALL
), paid AS (
    SELECT customer_id, sum(payment_amount::DECIMAL(18, 2)) AS cash
    FROM placed JOIN ($silver_payments) USING (order_id) GROUP BY ALL
), favourite AS (
    SELECT customer_id, category AS top_category
    FROM ($sold_lines) WHERE category IS NOT NULL GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, category) = 1
)
SELECT customer_id, full_name, coalesce(n, 0) AS order_count, coalesce(billed, 0)::DECIMAL(18, 2) AS order_amount,
       coalesce(cash, 0)::DECIMAL(18, 2) AS paid_amount, first_order_date, last_order_date, longest_gap_days,
       top_category
FROM ($silver_customers)
LEFT JOIN ordered USING (customer_id) LEFT JOIN paid USING (customer_id) LEFT JOIN favourite USING (customer_id)
WHERE customer_id <> 0
