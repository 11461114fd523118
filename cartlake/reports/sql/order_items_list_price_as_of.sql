WITH prices AS (
    SELECT product_id, drop_date AS list_price_date, min(price) AS list_price
    FROM raw_products WHERE price IS NOT NULL GROUP BY ALL
)
SELECT order_item_id, s.product_id, order_date, quantity, price, list_price, list_price_date,
       (quantity * (list_price::DECIMAL(24, 2) - price::DECIMAL(24, 2)))::DECIMAL(18, 2) AS discount_amount
FROM ($sold_lines) AS s LEFT JOIN prices ON prices.product_id = s.product_id AND list_price_date <= order_date
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY list_price_date DESC) = 1
