SELECT *, round(quantity * price::DECIMAL(24, 6), 2)::DOUBLE AS item_total FROM raw_order_items
