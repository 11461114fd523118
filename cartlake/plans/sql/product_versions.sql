SELECT * REPLACE (lower(product_name) AS product_name, lower(category) AS category) FROM ($filled_products)
