WITH sales AS (
    SELECT product_id, sum(item_total::DECIMAL(18, 2))::DECIMAL(18, 2) AS revenue
    FROM ($silver_order_items) WHERE product_id <> 0 GROUP BY product_id HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER w AS revenue_rank, sum(revenue) OVER w AS held, sum(revenue) OVER () AS total
    FROM sales WINDOW w AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_rank, held::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN held - revenue < 0.8 * total THEN 'A'
            WHEN held - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
