-- uses: load_stages, clean_customer_versions, newest_demographics
WITH latest AS (
    SELECT * FROM clean_customer_versions JOIN load_stages ON extracted_on < cutoff
    QUALIFY row_number() OVER (PARTITION BY stage, customer_key ORDER BY updated_on DESC NULLS LAST, cst_id DESC) = 1
)
SELECT
    stage, row_number() OVER (PARTITION BY stage ORDER BY customer_key)::INTEGER AS customer_id,
    customer_key, first_name, last_name, coalesce(crm_gender, erp_gender, 'Unknown') AS gender,
    marital_status, birth_date
FROM latest LEFT JOIN newest_demographics USING (customer_key)
WHERE length(customer_key) <= 50 AND greatest(length(first_name), length(last_name), 0) <= 100
