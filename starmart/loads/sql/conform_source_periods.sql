-- uses: clean_product_versions
SELECT
    product_key,
    strftime(prd_start_dt, '%Y%m%d')::INTEGER AS start_date_id,
    strftime(prd_end_dt, '%Y%m%d')::INTEGER AS end_date_id,
    prd_cost AS cost, prd_end_dt IS NULL AS is_current
FROM clean_product_versions
WHERE prd_start_dt BETWEEN '2003-01-01' AND '2025-12-31'
    AND (prd_end_dt IS NULL OR prd_end_dt BETWEEN '2003-01-01' AND '2025-12-31')
QUALIFY prd_id = max(prd_id) OVER (PARTITION BY product_key, prd_start_dt)
