-- A WITH clause that puts the landed drops in the place of the raw tables.
WITH fields AS ($landed_fields),
raw_customers AS (
    SELECT longs[1] AS customer_id, texts[2] AS customer_name, texts[3] AS email, texts[4] AS join_date,
           drop_date, file_path
    FROM fields WHERE table_name = 'customers'
),
raw_products AS (
    SELECT longs[1] AS product_id, texts[2] AS product_name, texts[3] AS category, doubles[4] AS price,
           drop_date, file_path
    FROM fields WHERE table_name = 'products'
),
raw_dates AS (
    SELECT longs[1] AS date_id, texts[2] AS date, texts[3] AS day_of_week, texts[4] AS month, ints[5] AS year,
           drop_date, file_path
    FROM fields WHERE table_name = 'dates'
),
raw_orders AS (
    SELECT longs[1] AS order_id, dates[2]::VARCHAR AS order_date, longs[3] AS customer_id, doubles[4] AS total_amount,
           drop_date, file_path
    FROM fields WHERE table_name = 'orders'
),
raw_order_items AS (
    SELECT longs[1] AS order_item_id, longs[2] AS order_id, longs[3] AS product_id, ints[4] AS quantity,
           doubles[5] AS price, drop_date, file_path
    FROM fields WHERE table_name = 'order_items'
),
raw_payments AS (
    SELECT longs[1] AS payment_id, longs[2] AS order_id, dates[3]::VARCHAR AS payment_date,
           doubles[4] AS payment_amount, drop_date, file_path
    FROM fields WHERE table_name = 'payments'
)
