SELECT * EXCLUDE (source_table)
         RENAME (quantity AS order_item_quantity, price AS order_item_unit_price, item_total AS order_item_total_amount)
FROM ($silver_order_items)
