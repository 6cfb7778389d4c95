SELECT
    nullif(upper(trim(sls_ord_num, ' ')), '') AS order_id,
    nullif(upper(trim(customer_key, ' ')), '') AS customer_key,
    nullif(upper(trim(product_key, ' ')), '') AS product_key,
    order_date, ship_date, due_date, quantity, sales_amount, unit_price, extracted_on
FROM crm_sales
