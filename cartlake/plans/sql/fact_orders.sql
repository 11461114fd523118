SELECT *, 'orders' AS source_table
FROM ($headers_with_customer)
LEFT JOIN ($order_calendar) USING (order_date)
LEFT JOIN (SELECT * EXCLUDE (source_table) FROM ($silver_payments)) USING (order_id)
JOIN ($lines_with_product) USING (order_id)
