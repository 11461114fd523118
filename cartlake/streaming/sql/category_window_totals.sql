WITH raw_order_items AS (FROM main.raw_order_items WHERE order_item_id IS NOT NULL),
firsts AS (
    FROM ($item_versions)
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY drop_date, product_id, quantity, price) = 1
), windows AS (SELECT *, date_trunc('week', drop_date)::DATE - unnest([0, 7, 14, 21]) AS window_start FROM firsts)
SELECT window_start, coalesce(category, 'UNKNOWN') AS category, count(*) AS item_count, sum(quantity)::BIGINT AS units,
       sum(item_total::DECIMAL(18, 2))::DECIMAL(18, 2) AS revenue
FROM windows LEFT JOIN ($silver_products) USING (product_id)
GROUP BY 1, 2
