-- Every landed line with the table that its file belongs to, if any, and the date in the file's name.
SELECT * EXCLUDE (date_text), $date(date_text) AS drop_date
FROM (
    SELECT *,
           nullif(split_part(regexp_extract(
               file_path, '^(dim/(?:customers|products|dates)|fact/(?:orders|order_items|payments))_[^/]*\.csv\z', 1
           ), '/', 2), '') AS table_name,
           regexp_extract(split_part(file_path, '/', -1), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS date_text
    FROM landing_lines
)
