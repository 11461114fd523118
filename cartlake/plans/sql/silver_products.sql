SELECT * EXCLUDE (drop_date), 'products' AS source_table
FROM ($product_versions)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY drop_date DESC, product_name, category, price) = 1
