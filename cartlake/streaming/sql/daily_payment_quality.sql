SELECT drop_date, count(*) FILTER (NOT is_dirty) AS clean_rows, count(*) FILTER (is_dirty) AS dirty_rows,
       coalesce(sum(amount) FILTER (NOT is_dirty), 0)::DECIMAL(18, 2) AS clean_amount,
       coalesce(sum(amount) FILTER (is_dirty), 0)::DECIMAL(18, 2) AS dirty_amount, dirty_rows / count(*) AS dirty_share
FROM (SELECT DISTINCT *, payment_amount::DECIMAL(18, 2) AS amount FROM ($quarantine_payments))
GROUP BY drop_date
