WITH earlier AS (WITH last_drop AS (SELECT DATE '2023-11-30') FROM ($fact_orders_as_of)),
later AS ($fact_orders),
changed AS (
    SELECT order_id FROM (FROM earlier EXCEPT FROM later) UNION SELECT order_id FROM (FROM later EXCEPT FROM earlier)
)
SELECT order_id,
       CASE WHEN a.n IS NULL THEN 'insert' WHEN b.n IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       coalesce(a.n, 0) AS rows_before, coalesce(b.n, 0) AS rows_after
FROM changed
LEFT JOIN (SELECT order_id, count(*) AS n FROM earlier GROUP BY ALL) a USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS n FROM later GROUP BY ALL) b USING (order_id)
