WITH delivered AS (
    SELECT order_id, drop_date, $date(order_date) AS day, min(drop_date) OVER (PARTITION BY order_id) AS first_drop
    FROM raw_orders
), marks AS (
    SELECT drop_date, coalesce(
        max(max(day)) OVER (ORDER BY drop_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), DATE '1900-01-01'
    ) AS mark
    FROM delivered GROUP BY drop_date
)
SELECT drop_date, mark AS high_water_mark, count(*) FILTER (day > mark) AS passed_rows,
       count(*) FILTER (day = mark) AS same_day_rows, count(*) FILTER (day < mark) AS late_rows,
       count(*) FILTER (day IS NULL) AS undated_rows,
       count(DISTINCT order_id) FILTER (drop_date = first_drop)
           - count(DISTINCT order_id) FILTER (drop_date = first_drop AND day > mark) AS missed_new_orders
FROM delivered JOIN marks USING (drop_date)
GROUP BY ALL
