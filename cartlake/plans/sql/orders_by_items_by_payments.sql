SELECT * FROM ($orders_by_items) LEFT JOIN (SELECT * EXCLUDE (source_table) FROM ($silver_payments)) USING (order_id)
