WITH lines AS (
    SELECT coalesce(year::VARCHAR, 'UNKNOWN') AS y, coalesce(month, 'UNKNOWN') AS m,
           coalesce(day_of_week, 'UNKNOWN') AS w,
           coalesce(category, 'UNKNOWN') AS c, order_id, quantity, amount
    FROM ($sold_lines) LEFT JOIN ($silver_dates) ON date = order_date
)
SELECT coalesce(y, 'ALL') AS order_year, coalesce(m, 'ALL') AS order_month, coalesce(w, 'ALL') AS order_day_of_week,
       coalesce(c, 'ALL') AS product_category, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units, sum(amount)::DECIMAL(18, 2) AS revenue
FROM lines
GROUP BY CUBE (y, m, w, c)
HAVING count(*) > 0
