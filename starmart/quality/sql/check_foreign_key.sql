-- uses: calendar_days
WITH links (from_table, from_column, parent, orphan_value) AS (
    SELECT 'crm_sales', 'customer_key', 'customer', upper(trim(customer_key, ' ')) FROM crm_sales
    UNION ALL SELECT 'erp_customers', 'customer_key', 'customer', upper(trim(customer_key, ' ')) FROM erp_customers
    UNION ALL SELECT 'erp_locations', 'customer_key', 'customer', upper(trim(customer_key, ' ')) FROM erp_locations
    UNION ALL SELECT 'crm_sales', 'product_key', 'product', upper(trim(product_key, ' ')) FROM crm_sales
    UNION ALL SELECT 'crm_sales', 'order_date', 'day', order_date::VARCHAR FROM crm_sales
    UNION ALL SELECT 'crm_sales', 'ship_date', 'day', ship_date::VARCHAR FROM crm_sales
    UNION ALL SELECT 'crm_sales', 'due_date', 'day', due_date::VARCHAR FROM crm_sales
    UNION ALL SELECT 'crm_products', 'prd_start_dt', 'day', prd_start_dt::VARCHAR FROM crm_products
    UNION ALL SELECT 'crm_products', 'prd_end_dt', 'day', prd_end_dt::VARCHAR FROM crm_products
),
parents (parent, orphan_value) AS (
    SELECT 'customer', upper(trim(cst_key, ' ')) FROM crm_customers
    UNION SELECT 'product', upper(trim(prd_key, ' ')) FROM crm_products
    UNION SELECT 'day', full_date::VARCHAR FROM calendar_days
)
SELECT from_table, from_column, orphan_value, count(*) AS row_count
FROM links ANTI JOIN parents USING (parent, orphan_value)
WHERE orphan_value != ''
GROUP BY from_table, from_column, orphan_value
