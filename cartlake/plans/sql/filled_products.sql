SELECT coalesce(product_id, 0) AS product_id, coalesce(product_name, 'Na') AS product_name,
       coalesce(category, 'Na') AS category, price, drop_date
FROM raw_products
