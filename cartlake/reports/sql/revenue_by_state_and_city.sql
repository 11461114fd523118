WITH places AS (
    FROM (
        SELECT customer_id, ingestion_timestamp, coalesce(nullif(lower(trim(state, ' ')), ''), 'na') AS state,
               coalesce(nullif(lower(trim(city, ' ')), ''), 'na') AS city
        FROM customer_profiles WHERE customer_id <> 0
    )
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC, state, city) = 1
)
SELECT year(order_date)::INTEGER AS order_year, coalesce(state, 'na') AS state, coalesce(city, 'na') AS city,
       count(*) AS order_count, count(DISTINCT nullif(customer_id, 0)) AS buyers,
       sum(total_amount::DECIMAL(18, 2))::DECIMAL(18, 2) AS order_amount
FROM ($silver_orders) LEFT JOIN places USING (customer_id)
WHERE order_date IS NOT NULL
GROUP BY 1, 2, 3
