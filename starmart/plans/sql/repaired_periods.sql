-- uses: load_stages, clean_product_versions
WITH corrected AS (
    SELECT * FROM clean_product_versions JOIN load_stages ON extracted_on < cutoff
    WHERE prd_start_dt BETWEEN '2003-01-01' AND '2025-12-31'
    QUALIFY prd_id = max(prd_id) OVER (PARTITION BY stage, product_key, prd_start_dt)
)
SELECT
    stage, product_key, prd_start_dt AS start_date,
    lead(prd_start_dt) OVER (PARTITION BY stage, product_key ORDER BY prd_start_dt) - 1 AS end_date,
    prd_cost AS cost
FROM corrected
