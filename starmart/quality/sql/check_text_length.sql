WITH texts (table_name, row_ref, column_name, max_length, content) AS (
    SELECT 'crm_sales', sls_ord_num, 'sls_ord_num', 20, sls_ord_num FROM crm_sales
    UNION ALL SELECT 'crm_customers', cst_id::VARCHAR, 'cst_key', 50, cst_key FROM crm_customers
    UNION ALL SELECT 'crm_customers', cst_id::VARCHAR, 'cst_firstname', 100, cst_firstname FROM crm_customers
    UNION ALL SELECT 'crm_customers', cst_id::VARCHAR, 'cst_lastname', 100, cst_lastname FROM crm_customers
    UNION ALL SELECT 'crm_products', prd_id::VARCHAR, 'prd_key', 50, prd_key FROM crm_products
    UNION ALL SELECT 'crm_products', prd_id::VARCHAR, 'prd_nm', 200, prd_nm FROM crm_products
    UNION ALL SELECT 'crm_products', prd_id::VARCHAR, 'prd_line', 50, prd_line FROM crm_products
    UNION ALL SELECT 'erp_locations', loc_id::VARCHAR, 'country', 100, country FROM erp_locations
    UNION ALL SELECT 'erp_categories', id, 'cat', 100, cat FROM erp_categories
    UNION ALL SELECT 'erp_categories', id, 'subcat', 100, subcat FROM erp_categories
    UNION ALL SELECT 'erp_categories', id, 'maintenance', 3, maintenance FROM erp_categories
)
SELECT * EXCLUDE (content), length(trim(content, ' '))::INTEGER AS actual_length
FROM texts
WHERE actual_length > max_length
