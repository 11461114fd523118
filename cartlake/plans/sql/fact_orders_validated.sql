WITH raw_orders AS (FROM main.raw_orders WHERE customer_id IS NOT NULL AND coalesce(total_amount, 0) >= 0),
     raw_order_items AS (FROM main.raw_order_items SEMI JOIN raw_orders USING (order_id)
         WHERE coalesce(quantity, 1) > 0),
     raw_payments AS (FROM main.raw_payments SEMI JOIN raw_orders USING (order_id)
         WHERE coalesce(payment_amount, 1) > 0)
SELECT * FROM ($fact_orders)
