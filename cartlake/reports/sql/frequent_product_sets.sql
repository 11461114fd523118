WITH RECURSIVE members AS MATERIALIZED (
    SELECT *, count(DISTINCT order_id) OVER () AS n FROM ($basket_members)
    QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(5, n / 1000)
), contained (order_id, n, ids) AS (
    SELECT order_id, n, [product_id] FROM members
    UNION ALL
    SELECT order_id, n, list_append(ids, product_id)
    FROM contained JOIN members USING (order_id, n) WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= greatest(5, n / 1000)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size, count(*) AS order_count,
       count(*) / n AS support
FROM contained
GROUP BY ids, n
