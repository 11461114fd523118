-- Needs the one-row table lookback with the number of days to reload.
WITH june AS (WITH last_drop AS (SELECT DATE '2023-06-30') FROM ($fact_orders_as_of)),
second_load AS (
    WITH last_drop AS (SELECT DATE '2023-09-30')
    FROM ($fact_orders_as_of)
    WHERE order_date > (SELECT coalesce(max(order_date) - (FROM lookback), DATE '1900-01-01') FROM june)
),
september AS (FROM june ANTI JOIN second_load USING (order_id) UNION ALL BY NAME FROM second_load),
third_load AS (
    FROM ($fact_orders)
    WHERE order_date > (SELECT coalesce(max(order_date) - (FROM lookback), DATE '1900-01-01') FROM september)
)
FROM september ANTI JOIN third_load USING (order_id) UNION ALL BY NAME FROM third_load
