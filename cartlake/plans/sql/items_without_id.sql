SELECT * FROM raw_order_items WHERE order_item_id IS NULL
