-- uses: normalized_sales
SELECT
    row_number() OVER (ORDER BY min(order_date) NULLS LAST, order_id) AS order_key,
    order_id, min(order_date) AS order_date
FROM normalized_sales
WHERE order_id IS NOT NULL
GROUP BY order_id
