WITH lookback AS (SELECT 30) SELECT * FROM ($fact_orders_after_three_loads)
