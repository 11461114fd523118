WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM ($basket_members)),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders, a.n AS orders_a,
           b.n AS orders_b
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT *, pair_orders / orders_a AS confidence_ab, pair_orders / orders_b AS confidence_ba,
       pair_orders * (SELECT count(DISTINCT order_id) FROM members) / (orders_a * orders_b) AS lift
FROM pairs
