SELECT
    upper(trim(customer_key, ' ')) AS customer_key,
    bdate AS birth_date,
    CASE
        WHEN upper(trim(gender, ' ')) IN ('M', 'MALE') THEN 'Male'
        WHEN upper(trim(gender, ' ')) IN ('F', 'FEMALE') THEN 'Female'
    END AS erp_gender
FROM erp_customers
WHERE trim(customer_key, ' ') != ''
QUALIFY erp_id = max(erp_id) OVER (PARTITION BY upper(trim(customer_key, ' ')))
