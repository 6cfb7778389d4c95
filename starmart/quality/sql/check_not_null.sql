WITH judged (table_name, row_ref, missing_columns) AS (
    SELECT 'crm_sales', sls_ord_num, concat_ws(',',
        if(trim(sls_ord_num, ' ') != '', NULL, 'sls_ord_num'),
        if(trim(customer_key, ' ') != '', NULL, 'customer_key'),
        if(trim(product_key, ' ') != '', NULL, 'product_key'),
        if(order_date IS NULL, 'order_date', NULL),
        if(ship_date IS NULL, 'ship_date', NULL),
        if(due_date IS NULL, 'due_date', NULL),
        if(quantity IS NULL, 'quantity', NULL),
        if(sales_amount IS NULL, 'sales_amount', NULL),
        if(unit_price IS NULL, 'unit_price', NULL))
    FROM crm_sales
    UNION ALL
    SELECT 'crm_customers', cst_id::VARCHAR, if(trim(cst_key, ' ') != '', '', 'cst_key') FROM crm_customers
    UNION ALL
    SELECT 'crm_products', prd_id::VARCHAR, concat_ws(',',
        if(trim(prd_key, ' ') != '', NULL, 'prd_key'),
        if(trim(prd_nm, ' ') != '', NULL, 'prd_nm'),
        if(prd_start_dt IS NULL, 'prd_start_dt', NULL))
    FROM crm_products
    UNION ALL
    SELECT 'erp_categories', id, concat_ws(',',
        if(trim(cat, ' ') != '', NULL, 'cat'),
        if(trim(subcat, ' ') != '', NULL, 'subcat'),
        if(trim(maintenance, ' ') != '', NULL, 'maintenance'))
    FROM erp_categories
)
SELECT * FROM judged WHERE missing_columns != ''
