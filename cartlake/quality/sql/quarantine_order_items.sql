SELECT *, coalesce(quantity <= 0, false) AS is_dirty FROM raw_order_items
