WITH built (step_name, row_count) AS (
    SELECT 'dim_customers', count(*) FROM ($silver_customers)
    UNION ALL SELECT 'dim_products', count(*) FROM ($dim_products)
    UNION ALL SELECT 'dim_dates', count(*) FROM ($dim_dates)
    UNION ALL SELECT 'fact_orders', count(*) FROM ($fact_orders)
)
SELECT step_name, 'model' AS step_kind, row_count, 'built' AS status FROM built
UNION ALL
SELECT concat_ws('.', table_name, column_name, check_name), 'check', failures, if(passed, 'passed', 'failed')
FROM ($key_check_report)
WHERE layer = 'silver'
