-- uses: ordered_products, products_bought_together
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_key, unnest([product_b, product_a]) AS neighbour
    FROM products_bought_together
    WHERE 10 * pair_orders >= greatest(orders_a, orders_b)
),
reached (product_key, origin) AS (
    SELECT product_key, product_key FROM ordered_products
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_key) WHERE origin < neighbour
)
SELECT
    product_key, min(origin) AS family_key, count(*) OVER (PARTITION BY min(origin)) AS family_size,
    (SELECT count(*) FROM links WHERE links.product_key = reached.product_key) AS link_count
FROM reached
GROUP BY product_key
