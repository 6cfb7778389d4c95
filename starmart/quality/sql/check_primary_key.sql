WITH keys (table_name, key_name, key_value) AS (
    SELECT 'crm_customers', 'cst_id', cst_id::VARCHAR FROM crm_customers
    UNION ALL SELECT 'crm_customers', 'cst_key', nullif(upper(trim(cst_key, ' ')), '') FROM crm_customers
    UNION ALL SELECT 'erp_customers', 'customer_key', nullif(upper(trim(customer_key, ' ')), '') FROM erp_customers
    UNION ALL SELECT 'erp_locations', 'loc_id', loc_id::VARCHAR FROM erp_locations
    UNION ALL SELECT 'erp_locations', 'customer_key', nullif(upper(trim(customer_key, ' ')), '') FROM erp_locations
    UNION ALL
    SELECT 'crm_products', 'prd_key,prd_start_dt', nullif(upper(trim(prd_key, ' ')), '') || '|' || prd_start_dt
    FROM crm_products
)
SELECT table_name, key_name, key_value, if(key_value IS NULL, 'null', 'duplicate') AS problem, count(*) AS row_count
FROM keys
GROUP BY table_name, key_name, key_value
HAVING key_value IS NULL OR count(*) > 1
