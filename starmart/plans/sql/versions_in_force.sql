-- uses: load_stages, normalized_sales, clean_product_versions
SELECT stage, product_key, order_date, prd_id, prd_start_dt AS cost_start_date, prd_cost AS unit_cost
FROM (SELECT DISTINCT product_key, order_date FROM normalized_sales)
JOIN clean_product_versions USING (product_key)
JOIN load_stages ON extracted_on < cutoff
WHERE prd_start_dt <= order_date
QUALIFY row_number() OVER (PARTITION BY stage, product_key, order_date ORDER BY prd_start_dt DESC, prd_id DESC) = 1
