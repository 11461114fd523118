SELECT * FROM raw_order_items
QUALIFY row_number() OVER (
    PARTITION BY order_item_id ORDER BY drop_date DESC, order_id, product_id, quantity, price
) = 1
