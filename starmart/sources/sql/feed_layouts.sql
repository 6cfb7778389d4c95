SELECT feed, header, string_split(header, ',') AS names, string_split(types, ' ') AS types
FROM (VALUES
    ('products', 'prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt',
        'bigint text text money text date date'),
    ('categories', 'id,cat,subcat,maintenance', 'text text text text'),
    ('customers', 'cst_id,cst_key,cst_firstname,cst_lastname,gender,marital_status,updated_on',
        'bigint text text text text text date'),
    ('demographics', 'erp_id,customer_key,bdate,gender', 'bigint text date text'),
    ('locations', 'loc_id,customer_key,country', 'bigint text text'),
    ('sales', 'sls_ord_num,customer_key,product_key,order_date,ship_date,due_date,quantity,sales_amount,unit_price',
        'text text text date date date int money money')
) AS layouts (feed, header, types)
