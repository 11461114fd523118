WITH sales AS (
    SELECT category, quantity, 1 - s.price / list_price AS discount
    FROM ($order_items_list_price_as_of) AS s JOIN ($silver_products) USING (product_id)
    WHERE quantity > 0 AND s.price > 0 AND list_price > 0
), fits AS (
    SELECT category, count(*) AS item_count, count(*) >= 30 AND max(discount) - min(discount) >= 0.001 AS sound,
           regr_slope(quantity, discount) AS b, regr_intercept(quantity, discount) AS a
    FROM sales GROUP BY category
)
SELECT category, item_count, CASE WHEN sound THEN b END AS slope, CASE WHEN sound THEN a END AS intercept FROM fits
