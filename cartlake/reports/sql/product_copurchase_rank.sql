WITH RECURSIVE members AS ($basket_members),
edges AS MATERIALIZED (
    SELECT a.product_id, b.product_id AS neighbour, count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS part
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
), nodes AS MATERIALIZED (SELECT product_id, count(*) AS neighbours, count(*) OVER () AS n
    FROM edges GROUP BY product_id),
scores (step, product_id, n, score) AS (
    SELECT 0, product_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, neighbour, n, 0.15::DOUBLE / n + 0.85 * sum(score * part)
    FROM scores JOIN edges USING (product_id) WHERE step < 20 GROUP BY step, neighbour, n
)
SELECT product_id, neighbours, score FROM scores JOIN nodes USING (product_id) WHERE step = 20
