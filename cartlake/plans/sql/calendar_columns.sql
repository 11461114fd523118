-- The calendar's columns in the place of the column day of the table days.
SELECT * EXCLUDE (day)
FROM (
    SELECT *, strftime(day, '%Y%m%d')::BIGINT AS date_id, strftime(day, '%Y-%m-%d') AS date,
           dayname(day) AS day_of_week, monthname(day) AS month, year(day)::INTEGER AS year
    FROM days
)
