$landed_tables
SELECT * FROM ($fact_orders)
