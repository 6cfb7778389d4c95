-- uses: accepted_products
WITH merged AS (
    SELECT
        *,
        max(product_id) FILTER (stage = 'before') OVER member AS previous_id,
        count(DISTINCT (product_name, product_line, category_code)) OVER member AS states
    FROM accepted_products
    WINDOW member AS (PARTITION BY product_key)
    QUALIFY row_number() OVER (member ORDER BY stage = 'before') = 1
)
SELECT
    row_number() OVER (ORDER BY previous_id NULLS LAST, product_key)::INTEGER AS product_id,
    previous_id, product_key, product_name, product_line, category_code,
    CASE WHEN previous_id IS NULL THEN 'inserted' WHEN states > 1 THEN 'updated' ELSE 'kept' END AS action
FROM merged
