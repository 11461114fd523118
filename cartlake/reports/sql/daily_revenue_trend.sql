WITH lines AS ($sold_lines),
days AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM lines),
daily AS (
    SELECT order_date, count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue
    FROM days LEFT JOIN lines USING (order_date) GROUP BY ALL
)
SELECT *, (sum(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING))::DECIMAL(18, 2) AS revenue_7d,
       (sum(revenue) OVER (ORDER BY order_date ROWS 27 PRECEDING))::DECIMAL(18, 2) AS revenue_28d,
       (sum(revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date))::DECIMAL(18, 2) AS revenue_ytd,
       lag(revenue, 364) OVER (ORDER BY order_date) AS revenue_prior_year
FROM daily
