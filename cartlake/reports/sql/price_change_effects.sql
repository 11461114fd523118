WITH changes AS (
    SELECT product_id, drop_date AS changed_on, min(price) AS new_price,
           lag(min(price)) OVER (PARTITION BY product_id ORDER BY drop_date) AS old_price
    FROM raw_products WHERE product_id IS NOT NULL AND price IS NOT NULL
    GROUP BY product_id, drop_date
    QUALIFY old_price <> new_price
), trading AS (SELECT DISTINCT order_date AS day FROM ($sold_lines) WHERE quantity > 0)
SELECT product_id, changed_on, old_price, new_price,
       coalesce(sum(quantity) FILTER (order_date - changed_on BETWEEN -28 AND -1), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (order_date - changed_on BETWEEN 0 AND 27), 0)::BIGINT AS units_after,
       (SELECT count(*) FROM trading WHERE day - changed_on BETWEEN -28 AND -1) AS days_before,
       (SELECT count(*) FROM trading WHERE day - changed_on BETWEEN 0 AND 27) AS days_after
FROM changes LEFT JOIN (FROM ($sold_lines) WHERE quantity > 0) USING (product_id)
GROUP BY product_id, changed_on, old_price, new_price
