-- uses: load_stages, clean_product_versions, load_dim_category
WITH latest AS (
    SELECT *, replace(left(product_key, 5), '-', '_') AS source_code
    FROM clean_product_versions JOIN load_stages ON extracted_on < cutoff
    QUALIFY row_number() OVER (PARTITION BY stage, product_key ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC) = 1
)
SELECT
    stage, row_number() OVER (PARTITION BY stage ORDER BY product_key)::INTEGER AS product_id,
    product_key, trim(prd_nm, ' ') AS product_name, nullif(trim(prd_line, ' '), '') AS product_line,
    c.category_id, c.category_code
FROM latest
LEFT JOIN category_aliases a ON a.alias_code = source_code
JOIN load_dim_category c ON c.category_code = coalesce(a.category_code, source_code)
WHERE length(product_key) <= 50 AND length(product_name) BETWEEN 1 AND 200 AND coalesce(length(product_line), 0) <= 50
