WITH lines (name, header, texts, numbers) AS (
    SELECT 'dim/customers', 'customer_id,customer_name,email,join_date',
           [customer_name, email, join_date], [customer_id::DOUBLE]
    FROM raw_customers
    UNION ALL
    SELECT 'dim/products', 'product_id,product_name,category,price', [product_name, category], [product_id, price]
    FROM raw_products
    UNION ALL
    SELECT 'dim/dates', 'date_id,date,day_of_week,month,year', [date, day_of_week, month], [date_id, year]
    FROM raw_dates
    UNION ALL
    SELECT 'fact/orders' || if(is_dirty, '_dirty', ''), 'order_id,order_date,customer_id,total_amount',
           [order_date], [order_id, customer_id, total_amount]
    FROM ($quarantine_orders)
    UNION ALL
    SELECT 'fact/order_items' || if(is_dirty, '_dirty', ''), 'order_item_id,order_id,product_id,quantity,price',
           [], [order_item_id, order_id, product_id, quantity, price]
    FROM ($quarantine_order_items)
    UNION ALL
    SELECT 'fact/payments' || if(is_dirty, '_dirty', ''), 'payment_id,order_id,payment_date,payment_amount',
           [payment_date], [payment_id, order_id, payment_amount]
    FROM ($quarantine_payments)
)
SELECT name || '_2024-02-01.csv' AS drop_path, header, count(*) AS row_count,
       sum(len(list_filter(texts, lambda t: coalesce(t, '') = '')) + len(numbers) - list_count(numbers))::BIGINT
           AS empty_fields,
       sum(coalesce(length(array_to_string(texts, '')), 0))::BIGINT AS text_chars
FROM lines
GROUP BY ALL
