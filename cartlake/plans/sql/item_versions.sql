-- Every raw item row, filled, with its line total.
SELECT *, round(quantity * price::DECIMAL(24, 6), 2)::DOUBLE AS item_total
FROM (
    SELECT coalesce(order_item_id, 0) AS order_item_id, coalesce(order_id, 0) AS order_id,
           coalesce(product_id, 0) AS product_id, coalesce(quantity, 0) AS quantity,
           coalesce(price, 0) AS price, drop_date
    FROM raw_order_items
)
