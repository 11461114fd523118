SELECT * FROM ($allocated_items) WHERE order_id <> 0
