WITH members AS (SELECT customer_id, join_date
    FROM ($silver_customers) WHERE join_date IS NOT NULL AND customer_id <> 0),
early AS (FROM members JOIN ($silver_orders) USING (customer_id) WHERE order_date BETWEEN join_date AND join_date + 90),
ordered AS (SELECT customer_id, min(order_date - join_date) AS wait FROM early GROUP BY ALL),
paid AS (
    SELECT customer_id, min(payment_date) AS paid_on
    FROM early JOIN ($silver_payments) USING (order_id)
    WHERE payment_amount > 0 AND payment_date BETWEEN order_date AND join_date + 90 GROUP BY ALL
), returned AS (SELECT DISTINCT customer_id, true AS again
    FROM early JOIN paid USING (customer_id) WHERE order_date > paid_on)
SELECT date_trunc('month', join_date)::DATE AS join_month, count(*) AS joined, count(wait) AS ordered,
       count(paid_on) AS paid, count(again) AS reordered, avg(wait) AS avg_days_to_order
FROM members LEFT JOIN ordered USING (customer_id) LEFT JOIN paid USING (customer_id)
LEFT JOIN returned USING (customer_id)
GROUP BY ALL
