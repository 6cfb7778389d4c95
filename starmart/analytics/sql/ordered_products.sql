-- uses: normalized_sales
SELECT order_id, product_key, count(*) OVER (PARTITION BY product_key) AS product_orders
FROM normalized_sales
WHERE order_id IS NOT NULL AND product_key IS NOT NULL AND quantity > 0
GROUP BY order_id, product_key
