SELECT order_id, count(*) AS item_count, sum(quantity)::BIGINT AS units FROM ($silver_order_items) GROUP BY order_id
