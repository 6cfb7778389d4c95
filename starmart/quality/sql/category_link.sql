-- uses: clean_product_versions
SELECT
    product_key, source_code, coalesce(category_code, source_code) AS category_code,
    CASE WHEN id IS NULL THEN 'none' WHEN alias_code IS NULL THEN 'direct' ELSE 'alias' END AS link,
    nullif(trim(cat, ' '), '') AS category, nullif(trim(subcat, ' '), '') AS subcategory
FROM (SELECT DISTINCT product_key, replace(left(product_key, 5), '-', '_') AS source_code FROM clean_product_versions)
LEFT JOIN category_aliases ON alias_code = source_code
LEFT JOIN erp_categories ON id = coalesce(category_code, source_code)
