WITH latest AS (
    FROM (SELECT coalesce(COLUMNS(* EXCLUDE (drop_date)), 0) AS '\0', drop_date FROM priced_order_items)
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id ORDER BY drop_date DESC, order_id, product_id, quantity, price, item_total
    ) = 1
)
SELECT * EXCLUDE (drop_date)
         REPLACE (if(item_total = 0, round(quantity * price::DECIMAL(24, 6), 2)::DOUBLE, item_total) AS item_total),
       latest.item_total = 0 AS repaired
FROM latest
