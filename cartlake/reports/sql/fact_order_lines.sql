WITH paid AS (
    SELECT order_id, sum(round(payment_amount * 100)::HUGEINT) AS cash FROM ($silver_payments) GROUP BY ALL
), weighed AS (
    SELECT *, coalesce(cash, 0) AS p,
           CASE WHEN max(amount) OVER (PARTITION BY order_id) > 0 THEN greatest(amount * 100, 0) ELSE 1 END::HUGEINT AS w
    FROM ($sold_lines) LEFT JOIN paid USING (order_id)
), shares AS (
    SELECT *, sum(w) OVER (PARTITION BY order_id) AS t,
           (sign(p) * ((2 * abs(p) * sum(w) OVER by_item + t) // (2 * t)))::BIGINT AS running
    FROM weighed WINDOW by_item AS (PARTITION BY order_id ORDER BY order_item_id)
)
SELECT order_item_id, order_id, product_id, quantity, amount AS item_total, order_date, customer_id,
       ((running - lag(running, 1, 0) OVER (PARTITION BY order_id ORDER BY order_item_id)) * 0.01)::DECIMAL(18, 2)
           AS allocated_amount
FROM shares
