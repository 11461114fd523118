SELECT *, 'orders' AS source_table FROM raw_orders
