-- uses: clean_product_versions
WITH placed AS (
    SELECT
        prd_id, product_key, prd_start_dt, prd_end_dt,
        max(coalesce(prd_end_dt, 'infinity')) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach,
        lead(prd_id) OVER in_order IS NULL AS is_last,
        count(*) FILTER (prd_end_dt IS NULL) OVER (PARTITION BY product_key) AS open_rows
    FROM clean_product_versions
    WHERE prd_start_dt IS NOT NULL
    WINDOW in_order AS (PARTITION BY product_key ORDER BY prd_start_dt, prd_id)
),
judged AS (
    SELECT prd_id, product_key, prd_start_dt, prd_end_dt, unnest([
        if(prd_end_dt < prd_start_dt, 'inverted', NULL),
        if(reach >= prd_start_dt, 'overlap', NULL),
        if(prd_end_dt IS NULL AND open_rows > 1, 'several_open', NULL),
        if(prd_end_dt IS NULL AND NOT is_last, 'stale_open', NULL),
        if(is_last AND open_rows = 0, 'none_open', NULL)
    ]) AS problem
    FROM placed
)
SELECT * FROM judged WHERE problem IS NOT NULL
