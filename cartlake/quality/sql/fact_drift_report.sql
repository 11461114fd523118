WITH loaded AS (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM ($fact_orders_incremental)),
rebuilt AS (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM ($fact_orders)),
tallies (month_start, order_id, held, due, equal) AS (
    SELECT month_start, order_id, 1, 0, 0 FROM loaded
    UNION ALL SELECT month_start, order_id, 0, 1, 0 FROM rebuilt
    UNION ALL SELECT month_start, order_id, 0, 0, 1 FROM (FROM loaded INTERSECT FROM rebuilt)
), differing AS (
    SELECT month_start, order_id, sum(held) AS rows_held, sum(due) AS rows_due
    FROM tallies GROUP BY ALL HAVING greatest(rows_held, rows_due) > sum(equal)
)
SELECT month_start, count(*) FILTER (rows_held = 0) AS missing_orders,
       count(*) FILTER (rows_held > 0 AND rows_due > 0) AS stale_orders,
       count(*) FILTER (rows_due = 0) AS surplus_orders, sum(rows_due - rows_held)::BIGINT AS rows_short
FROM differing
GROUP BY ALL
