-- What a run on landing_lines finds: the sizes of its tables, its silver orders, and each order's fact rows.
SELECT * FROM (
$landed_tables
SELECT unnest(['customers', 'products', 'dates', 'orders', 'order_items', 'payments']) AS part,
       NULL::BIGINT AS order_id, NULL::DATE AS order_date,
       unnest([(SELECT count(*) FROM raw_customers), (SELECT count(*) FROM raw_products),
               (SELECT count(*) FROM raw_dates), (SELECT count(*) FROM raw_orders),
               (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM raw_payments)]) AS lines,
       unnest([(SELECT count(*) FROM ($silver_customers)), (SELECT count(*) FROM ($silver_products)),
               (SELECT count(*) FROM ($silver_dates)), (SELECT count(*) FROM ($silver_orders)),
               (SELECT count(*) FROM ($silver_order_items)), (SELECT count(*) FROM ($silver_payments))]) AS kept
UNION ALL SELECT 'order', order_id, order_date, NULL, coalesce(kept, 0)
FROM ($silver_orders) LEFT JOIN (SELECT order_id, count(*) AS kept FROM ($fact_orders) GROUP BY ALL) USING (order_id)
)
