WITH lookback AS (SELECT 0) SELECT * FROM ($fact_orders_after_three_loads)
