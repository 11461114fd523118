SELECT * RENAME (product_price AS product_list_price)
FROM ($order_lines) LEFT JOIN ($dim_products) USING (product_id)
