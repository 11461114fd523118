WITH versions AS (SELECT *, date_trunc('quarter', drop_date)::DATE AS batch_start FROM ($item_versions)),
winners AS (
    SELECT batch_start, order_item_id, (order_id, product_id, quantity, price) AS content,
           item_total::DECIMAL(18, 2) AS amount, count(*) OVER (PARTITION BY batch_start, order_item_id) AS n
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY batch_start, order_item_id ORDER BY drop_date DESC, order_id, product_id, quantity, price
    ) = 1
), steps AS (
    SELECT *, lag(content) OVER w AS earlier, amount - coalesce(lag(amount) OVER w, 0) AS growth
    FROM winners
    WINDOW w AS (PARTITION BY order_item_id ORDER BY batch_start)
)
SELECT batch_start, sum(n)::BIGINT AS rows_read,
       count(*) FILTER (earlier IS NULL) AS inserted,
       count(*) FILTER (earlier <> content) AS updated,
       count(*) FILTER (earlier = content) AS unchanged,
       (sum(inserted) OVER (ORDER BY batch_start))::BIGINT AS table_rows,
       (sum(sum(growth)) OVER (ORDER BY batch_start))::DECIMAL(18, 2) AS table_amount
FROM steps
GROUP BY batch_start
