WITH codes (table_name, column_name, code, allowed) AS (
    SELECT 'crm_customers', 'gender', gender, ['M', 'F', 'MALE', 'FEMALE', 'UNKNOWN'] FROM crm_customers
    UNION ALL SELECT 'erp_customers', 'gender', gender, ['M', 'F', 'MALE', 'FEMALE', 'UNKNOWN'] FROM erp_customers
    UNION ALL
    SELECT 'crm_customers', 'marital_status', marital_status, ['S', 'M', 'SINGLE', 'MARRIED'] FROM crm_customers
    UNION ALL SELECT 'crm_products', 'prd_line', prd_line, ['R', 'M', 'S', 'T'] FROM crm_products
    UNION ALL SELECT 'erp_categories', 'maintenance', maintenance, ['YES', 'NO'] FROM erp_categories
    UNION ALL
    SELECT 'country_regions', 'region_name', region_name, ['NORTH AMERICA', 'EUROPE', 'PACIFIC'] FROM country_regions
)
SELECT table_name, column_name, upper(trim(code, ' ')) AS stray_value, count(*) AS row_count
FROM codes
WHERE stray_value != '' AND NOT list_contains(allowed, stray_value)
GROUP BY table_name, column_name, stray_value
