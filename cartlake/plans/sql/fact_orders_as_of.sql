-- The fact rows from the drops up to the day in the one-row table last_drop.
WITH raw_customers AS (FROM main.raw_customers WHERE drop_date <= (FROM last_drop)),
     raw_products AS (FROM main.raw_products WHERE drop_date <= (FROM last_drop)),
     raw_dates AS (FROM main.raw_dates WHERE drop_date <= (FROM last_drop)),
     raw_orders AS (FROM main.raw_orders WHERE drop_date <= (FROM last_drop)),
     raw_order_items AS (FROM main.raw_order_items WHERE drop_date <= (FROM last_drop)),
     raw_payments AS (FROM main.raw_payments WHERE drop_date <= (FROM last_drop))
SELECT * FROM ($fact_orders)
