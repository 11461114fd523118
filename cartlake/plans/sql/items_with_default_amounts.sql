SELECT * REPLACE (coalesce(quantity, 0) AS quantity, coalesce(price, 0) AS price) FROM raw_order_items
