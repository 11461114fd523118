WITH tested AS (
    SELECT *,
           list_filter(names, lambda name, i: texts[i] IS NOT NULL AND CASE kinds[i]
               WHEN 'long' THEN longs[i] IS NULL WHEN 'int' THEN ints[i] IS NULL WHEN 'double' THEN doubles[i] IS NULL
           END)[1] AS bad_number,
           list_filter(names, lambda name, i: texts[i] IS NOT NULL AND kinds[i] = 'date' AND dates[i] IS NULL)[1]
               AS bad_date
    FROM ($landed_fields) JOIN ($declared_drops) USING (table_name)
)
SELECT file_path, line_no, table_name, line_text,
       CASE WHEN len(texts) < len(names) THEN 'too_few_fields' WHEN len(texts) > len(names) THEN 'too_many_fields'
            WHEN bad_number IS NOT NULL THEN 'bad_number' WHEN bad_date IS NOT NULL THEN 'bad_date' END AS reason,
       CASE WHEN len(texts) = len(names) THEN coalesce(bad_number, bad_date) END AS bad_column
FROM tested
WHERE reason IS NOT NULL
