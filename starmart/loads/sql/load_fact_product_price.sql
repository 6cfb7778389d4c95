-- uses: repaired_periods, load_dim_product
SELECT
    row_number() OVER (ORDER BY product_id, start_date)::INTEGER AS product_price_id,
    product_id,
    strftime(start_date, '%Y%m%d')::INTEGER AS start_date_id,
    strftime(end_date, '%Y%m%d')::INTEGER AS end_date_id,
    cost, end_date IS NULL AS is_current, product_key
FROM repaired_periods JOIN load_dim_product USING (product_key)
WHERE stage = 'after'
