-- uses: clean_customer_versions, newest_demographics, customer_locations
WITH crm AS (
    SELECT * FROM clean_customer_versions
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY updated_on DESC NULLS LAST, cst_id DESC) = 1
)
SELECT
    customer_key,
    crm.customer_key IS NOT NULL AS in_crm,
    erp.customer_key IS NOT NULL AS in_erp,
    places.customer_key IS NOT NULL AS in_locations,
    crm_gender, erp_gender, coalesce(crm_gender != erp_gender, false) AS gender_conflict
FROM crm
FULL JOIN newest_demographics erp USING (customer_key)
FULL JOIN customer_locations places USING (customer_key)
WHERE gender_conflict OR NOT (in_crm AND in_erp AND in_locations)
