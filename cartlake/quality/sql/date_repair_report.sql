WITH texts (table_name, column_name, date_text) AS (
    SELECT 'customers', 'join_date', join_date FROM raw_customers
    UNION ALL SELECT 'dates', 'date', date FROM raw_dates
    UNION ALL SELECT 'orders', 'order_date', order_date FROM raw_orders
    UNION ALL SELECT 'payments', 'payment_date', payment_date FROM raw_payments
), unreadable AS (
    SELECT *, count(*) AS row_count FROM texts WHERE date_text IS NOT NULL AND $date(date_text) IS NULL GROUP BY ALL
), shaped AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?') THEN 'unpadded'
                WHEN regexp_full_match(date_text, ' *\d{4}-\d\d?-\d\d? *') THEN 'stray_spaces'
                WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d[ T][\d:]+') THEN 'with_time'
                WHEN regexp_full_match(date_text, '\d{8}') THEN 'digits_only'
                WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}') THEN 'day_first' END AS shape,
           try_strptime(trim(date_text)[:10], ['%Y-%m-%d', '%Y%m%d', '%d/%m/%Y'])::DATE AS day
    FROM unreadable
)
SELECT * EXCLUDE (shape, day), CASE WHEN year(day) > 0 THEN shape END AS notation,
       CASE WHEN notation IS NOT NULL THEN day END AS repaired_date
FROM shaped
