WITH arrivals AS (SELECT *, min(landed_on) OVER (PARTITION BY file_path) AS arrived FROM landing_history),
found AS MATERIALIZED (
    SELECT 1 AS run_no, * FROM (
        WITH landing_lines AS (FROM arrivals WHERE arrived <= '2024-04-30') FROM ($landed_run)
    ) UNION ALL SELECT 2 AS run_no, * FROM (
        WITH landing_lines AS (FROM arrivals WHERE arrived <= '2024-06-30') FROM ($landed_run)
    ) UNION ALL SELECT 3 AS run_no, * FROM (
        WITH landing_lines AS (FROM arrivals) FROM ($landed_run)
    )
),
orders AS (FROM found WHERE part = 'order'),
first_read AS (FROM orders WHERE run_no = 1),
first_stored AS (FROM first_read WHERE kept > 0),
second_read AS (
    FROM orders WHERE run_no = 2 AND order_date > (SELECT coalesce(max(order_date), '1900-01-01') FROM first_stored)
),
second_stored AS (
    FROM (FROM first_stored UNION ALL FROM second_read WHERE kept > 0)
    QUALIFY run_no = max(run_no) OVER (PARTITION BY order_id)
),
third_read AS (
    FROM orders WHERE run_no = 3 AND order_date > (SELECT coalesce(max(order_date), '1900-01-01') FROM second_stored)
),
third_stored AS (
    FROM (FROM second_stored UNION ALL FROM third_read WHERE kept > 0)
    QUALIFY run_no = max(run_no) OVER (PARTITION BY order_id)
),
entries AS (
    SELECT run_no, 'bronze' AS layer, part, lines AS input, lines AS output, lines AS total FROM found WHERE lines >= 0
    UNION ALL SELECT run_no, 'silver', part, lines, kept, kept FROM found WHERE lines >= 0
    UNION ALL SELECT run_no, 'gold', 'dim_' || part, kept, kept, kept
    FROM found WHERE part IN ('customers', 'products', 'dates')
    UNION ALL SELECT 1, 'gold', 'fact_orders', count(*), sum(kept), (SELECT sum(kept) FROM first_stored) FROM first_read
    UNION ALL SELECT 2, 'gold', 'fact_orders', count(*), sum(kept), (SELECT sum(kept) FROM second_stored) FROM second_read
    UNION ALL SELECT 3, 'gold', 'fact_orders', count(*), sum(kept), (SELECT sum(kept) FROM third_stored) FROM third_read
)
SELECT run_no, layer, part AS table_name,
       CASE WHEN input = 0 AND layer <> 'gold' THEN 'skipped' ELSE 'written' END AS status, input AS rows_read,
       coalesce(output, 0)::BIGINT AS rows_written, coalesce(total, 0)::BIGINT AS table_rows
FROM entries
