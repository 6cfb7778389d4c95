SELECT
    row_number() OVER (ORDER BY id)::INTEGER AS category_id,
    trim(cat, ' ') AS category, trim(subcat, ' ') AS subcategory, trim(maintenance, ' ') AS maintenance_flag,
    id AS category_code
FROM erp_categories
WHERE length(category) BETWEEN 1 AND 100
    AND length(subcategory) BETWEEN 1 AND 100
    AND length(maintenance_flag) BETWEEN 1 AND 3
