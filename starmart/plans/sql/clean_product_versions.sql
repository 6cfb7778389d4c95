SELECT upper(trim(prd_key, ' ')) AS product_key, * EXCLUDE (prd_key)
FROM crm_products
WHERE trim(prd_key, ' ') != ''
