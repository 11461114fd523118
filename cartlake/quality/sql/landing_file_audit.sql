WITH files AS (
    SELECT file_path, table_name, drop_date,
           count(*) FILTER (line_no > 1 AND replace(line_text, ' ', '') <> '') AS data_lines,
           count(*) FILTER (line_no > 1 AND replace(line_text, ' ', '') = '') AS blank_lines,
           string_split(lower(min(line_text) FILTER (line_no = 1)), ',') AS header
    FROM ($landed_files)
    GROUP BY ALL
)
SELECT files.* EXCLUDE (header),
       CASE WHEN table_name IS NULL THEN 'ignored' WHEN header = names THEN 'ok'
            WHEN list_sort(header) = list_sort(names) THEN 'reordered' ELSE 'different' END AS header_status
FROM files LEFT JOIN ($declared_drops) USING (table_name)
