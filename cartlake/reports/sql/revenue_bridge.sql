WITH sales AS (
    SELECT coalesce(category, 'UNKNOWN') AS category, product_id,
           sum(quantity) FILTER (year(order_date) = 2022) AS q0, sum(amount) FILTER (year(order_date) = 2022) AS r0,
           sum(quantity) FILTER (year(order_date) = 2023) AS q1, sum(amount) FILTER (year(order_date) = 2023) AS r1
    FROM ($sold_lines) WHERE quantity > 0 AND year(order_date) IN (2022, 2023)
    GROUP BY ALL
), valued AS (SELECT *, (sign(r0) * ((200 * abs(r0) * q1 + q0)::HUGEINT // (2 * q0)))::BIGINT * 0.01 AS mid FROM sales)
SELECT category,
       coalesce(sum(r0), 0)::DECIMAL(18, 2) AS prior_revenue,
       coalesce(sum(mid - r0), 0)::DECIMAL(18, 2) AS volume_effect,
       coalesce(sum(r1 - mid), 0)::DECIMAL(18, 2) AS price_effect,
       coalesce(sum(r1) FILTER (q0 IS NULL), 0)::DECIMAL(18, 2) AS new_products,
       coalesce(sum(-r0) FILTER (q1 IS NULL), 0)::DECIMAL(18, 2) AS lost_products,
       coalesce(sum(r1), 0)::DECIMAL(18, 2) AS revenue
FROM valued
GROUP BY ALL
