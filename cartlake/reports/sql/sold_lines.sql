-- The silver items of silver orders, with the order's date and customer and the product's category, if listed.
SELECT i.* EXCLUDE (source_table), item_total::DECIMAL(18, 2) AS amount, order_date, customer_id, category, product_name
FROM ($silver_order_items) AS i
JOIN ($silver_orders) USING (order_id)
LEFT JOIN ($silver_products) USING (product_id)
