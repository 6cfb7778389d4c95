SELECT
    nullif(upper(trim(cst_key, ' ')), '') AS customer_key,
    nullif(trim(cst_firstname, ' '), '') AS first_name,
    nullif(trim(cst_lastname, ' '), '') AS last_name,
    CASE
        WHEN upper(trim(gender, ' ')) IN ('M', 'MALE') THEN 'Male'
        WHEN upper(trim(gender, ' ')) IN ('F', 'FEMALE') THEN 'Female'
    END AS crm_gender,
    CASE
        WHEN upper(trim(marital_status, ' ')) IN ('S', 'SINGLE') THEN 'Single'
        WHEN upper(trim(marital_status, ' ')) IN ('M', 'MARRIED') THEN 'Married'
    END AS marital_status,
    updated_on, cst_id, extracted_on
FROM crm_customers
WHERE trim(cst_key, ' ') != ''
