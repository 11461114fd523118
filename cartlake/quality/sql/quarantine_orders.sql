SELECT *, CASE WHEN customer_id IS NULL THEN 'missing_customer'
       WHEN total_amount < 0 THEN 'negative_total' END AS reason,
       reason IS NOT NULL AS is_dirty
FROM raw_orders
