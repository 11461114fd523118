WITH june AS (WITH last_drop AS (SELECT DATE '2023-06-30') FROM ($fact_orders_as_of)),
fresh AS (FROM ($fact_orders) WHERE order_date BETWEEN '2023-04-01' AND '2023-06-30')
SELECT * FROM june ANTI JOIN fresh USING (order_id)
WHERE (order_date BETWEEN '2023-04-01' AND '2023-06-30') IS NOT TRUE
UNION ALL BY NAME
SELECT * FROM fresh
