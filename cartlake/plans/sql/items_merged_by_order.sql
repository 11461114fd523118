WITH later AS (FROM raw_order_items WHERE drop_date > '2023-06-30')
SELECT * FROM raw_order_items ANTI JOIN later USING (order_id) WHERE drop_date <= '2023-06-30'
UNION ALL
SELECT * FROM later
