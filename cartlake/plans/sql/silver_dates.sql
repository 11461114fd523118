SELECT $date(date_text) AS date, day_of_week, month, year, 'dates' AS source_table
FROM (
    SELECT coalesce(date, 'Na') AS date_text, coalesce(lower(day_of_week), 'na') AS day_of_week,
           coalesce(lower(month), 'na') AS month, coalesce(year, 0) AS year, drop_date
    FROM raw_dates
)
QUALIFY row_number() OVER (PARTITION BY date_text ORDER BY drop_date DESC, day_of_week, month, year) = 1
