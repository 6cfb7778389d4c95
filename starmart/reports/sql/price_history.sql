-- uses: repaired_periods, load_dim_product
SELECT
    product_key, product_name, product_line, category, subcategory, cost, end_date IS NULL AS is_current,
    start_date AS price_start_date, end_date AS price_end_date
FROM repaired_periods JOIN load_dim_product USING (product_key) JOIN load_dim_category USING (category_id)
WHERE stage = 'after'
