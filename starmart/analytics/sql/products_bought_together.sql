-- uses: ordered_products
SELECT
    a.product_key AS product_a, b.product_key AS product_b, count(*) AS pair_orders,
    a.product_orders AS orders_a, b.product_orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM ordered_products) / (orders_a * orders_b) AS lift
FROM ordered_products a JOIN ordered_products b ON a.order_id = b.order_id AND a.product_key < b.product_key
GROUP BY product_a, product_b, orders_a, orders_b
HAVING count(*) >= 3
