WITH exported AS (
    SELECT 'dim_customers' AS table_name, NULL::DATE AS day, customer_id::VARCHAR AS key, 0::DOUBLE AS amount,
           to_json(gold) AS fields
    FROM ($silver_customers) AS gold
    UNION ALL SELECT 'dim_products', NULL, product_id::VARCHAR, product_price, to_json(gold)
    FROM ($dim_products) AS gold
    UNION ALL SELECT 'dim_dates', NULL, date_key::VARCHAR, 0, to_json(gold)
    FROM ($dim_dates) AS gold
    UNION ALL SELECT 'fact_orders', order_date, order_id::VARCHAR, order_item_total_amount, to_json(gold)
    FROM ($fact_orders) AS gold
)
SELECT table_name, date_trunc('month', day)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT key) AS distinct_keys,
       sum(len(list_filter(json_type(fields, '$.*'), lambda kind: kind = 'NULL')))::BIGINT AS null_fields,
       coalesce(sum(amount::DECIMAL(18, 2)), 0)::DECIMAL(18, 2) AS amount
FROM exported
GROUP BY ALL
