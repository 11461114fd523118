WITH o AS ($silver_orders), i AS ($silver_order_items),
children (child_table, parent_table, link) AS (
    SELECT 'order_items', 'orders', nullif(order_id, 0)::VARCHAR FROM i
    UNION ALL SELECT 'payments', 'orders', nullif(order_id, 0) FROM ($silver_payments)
    UNION ALL SELECT 'order_items', 'products', nullif(product_id, 0) FROM i
    UNION ALL SELECT 'orders', 'customers', nullif(customer_id, 0) FROM o
    UNION ALL SELECT 'orders', 'dates', order_date::VARCHAR FROM o
), parents (parent_table, link) AS (
    SELECT source_table, order_id::VARCHAR FROM o WHERE order_id <> 0
    UNION ALL SELECT source_table, product_id FROM ($silver_products) WHERE product_id <> 0
    UNION ALL SELECT source_table, customer_id FROM ($silver_customers) WHERE customer_id <> 0
    UNION ALL SELECT source_table, date::VARCHAR FROM ($silver_dates) WHERE date IS NOT NULL
), joins (child_table, parent_table) AS (
    VALUES ('order_items', 'orders'), ('payments', 'orders'), ('order_items', 'products'),
           ('orders', 'customers'), ('orders', 'dates')
), findings AS (
    SELECT *, 'child' AS finding FROM children
    UNION ALL SELECT *, 'orphan' FROM children ANTI JOIN parents USING (parent_table, link) WHERE link IS NOT NULL
    UNION ALL SELECT child_table, parent_table, link, 'unused'
              FROM joins JOIN parents USING (parent_table) ANTI JOIN children USING (child_table, parent_table, link)
)
SELECT child_table, parent_table, count(*) FILTER (finding = 'child') AS child_rows,
       count(*) FILTER (finding = 'child' AND link IS NULL) AS missing_rows,
       count(*) FILTER (finding = 'orphan') AS orphan_rows,
       count(DISTINCT link) FILTER (finding = 'orphan') AS orphan_keys,
       count(*) FILTER (finding = 'unused') AS unused_parents
FROM joins LEFT JOIN findings USING (child_table, parent_table)
GROUP BY ALL
