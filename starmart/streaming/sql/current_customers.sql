-- uses: clean_customer_versions
-- Without the ids, which depend on the order of arrival.
SELECT
    customer_key, first_name, last_name, coalesce(crm_gender, 'Unknown') AS gender, marital_status, updated_on, cst_id
FROM clean_customer_versions
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY updated_on DESC NULLS LAST, cst_id DESC) = 1
