-- Every data line of a table, with its fields read as text, as each kind of number and as dates.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS texts
    FROM ($landed_files)
    WHERE table_name IS NOT NULL AND line_no > 1 AND replace(line_text, ' ', '') <> ''
), whole AS (
    SELECT *, list_transform(
        texts, lambda f: CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN try_cast(f AS BIGINT) END
    ) AS longs
    FROM split
)
SELECT *, list_transform(longs, lambda n: try_cast(n AS INTEGER)) AS ints,
       list_transform(texts, lambda f: CASE WHEN isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END)
           AS doubles,
       list_transform(texts, lambda f: $date(f)) AS dates
FROM whole
