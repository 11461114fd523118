SELECT order_item_id, count(*) AS row_count FROM raw_order_items GROUP BY ALL HAVING count(order_item_id) > 1
