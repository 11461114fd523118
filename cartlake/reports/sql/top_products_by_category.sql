WITH sales AS (
    SELECT date_trunc('quarter', order_date)::DATE AS quarter_start, category, product_id, product_name,
           sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(18, 2) AS revenue
    FROM ($sold_lines) WHERE order_date IS NOT NULL AND category IS NOT NULL AND product_id <> 0 GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY quarter_start, category ORDER BY revenue DESC, product_id))::INTEGER
        AS revenue_rank
    FROM sales
)
SELECT r.*, p.revenue_rank AS prior_rank
FROM ranked r LEFT JOIN ranked p ON p.product_id = r.product_id AND p.quarter_start + INTERVAL 3 MONTH = r.quarter_start
WHERE r.revenue_rank <= 10
