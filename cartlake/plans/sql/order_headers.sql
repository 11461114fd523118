SELECT * EXCLUDE (source_table) RENAME (total_amount AS order_total_amount) FROM ($silver_orders)
