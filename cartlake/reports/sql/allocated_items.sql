-- Every silver item of positive value with its share of its order's payments.
WITH paid AS (
    SELECT order_id, sum(round(payment_amount * 100)::HUGEINT) AS cash FROM ($silver_payments) GROUP BY ALL
), lines AS (
    SELECT *, round(item_total * 100)::HUGEINT AS value, coalesce(cash, 0) AS p,
           sum(value) OVER (PARTITION BY order_id) AS t,
           sum(value) OVER (PARTITION BY order_id ORDER BY order_item_id) AS so_far
    FROM ($silver_order_items) LEFT JOIN paid USING (order_id)
    WHERE item_total > 0
), shares AS (SELECT *, (sign(p) * ((2 * abs(p) * so_far + t) // (2 * t)))::BIGINT AS running FROM lines)
SELECT order_item_id, order_id, product_id, item_total::DECIMAL(18, 2) AS item_total,
       ((running - lag(running, 1, 0) OVER (PARTITION BY order_id ORDER BY order_item_id)) * 0.01)::DECIMAL(18, 2)
           AS allocated_amount
FROM shares
