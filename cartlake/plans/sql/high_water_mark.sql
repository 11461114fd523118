SELECT max(order_date) AS high_water_mark FROM ($fact_orders)
