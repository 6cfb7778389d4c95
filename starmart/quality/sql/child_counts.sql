-- uses: clean_product_versions, normalized_sales
SELECT
    product_key, version_count, count(extracted_on) AS line_count,
    count(DISTINCT order_id) AS order_count, max(order_date) AS last_order_date
FROM (SELECT product_key, count(*) AS version_count FROM clean_product_versions GROUP BY product_key)
LEFT JOIN normalized_sales USING (product_key)
GROUP BY product_key, version_count
