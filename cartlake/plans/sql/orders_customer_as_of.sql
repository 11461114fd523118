SELECT o.* EXCLUDE (source_table), h.* EXCLUDE (customer_id, valid_to)
FROM ($silver_orders) AS o
LEFT JOIN ($customer_history) AS h
    ON h.customer_id = o.customer_id AND valid_from <= order_date AND order_date < coalesce(valid_to, 'infinity')
