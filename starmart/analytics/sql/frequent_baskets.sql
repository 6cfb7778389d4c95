-- uses: ordered_products
WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, replace(left(product_key, 5), '-', '_') AS code, count(DISTINCT order_id) OVER () AS total
    FROM ordered_products
),
contained (order_id, members, total) AS (
    SELECT DISTINCT order_id, []::VARCHAR[], total FROM items
    UNION ALL
    SELECT order_id, list_append(members, code), total
    FROM contained JOIN items USING (order_id, total)
    WHERE len(members) = 0 OR code > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, code) >= greatest(10, total * 0.002)
)
SELECT
    array_to_string(members, ',') AS codes, len(members)::INTEGER AS set_size,
    count(*) AS order_count, count(*) / total AS support
FROM contained
WHERE len(members) > 0
GROUP BY members, total
