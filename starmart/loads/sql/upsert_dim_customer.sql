-- uses: accepted_customers
WITH merged AS (
    SELECT
        *,
        max(customer_id) FILTER (stage = 'before') OVER member AS previous_id,
        count(DISTINCT (first_name, last_name, gender, marital_status, birth_date)) OVER member AS states
    FROM accepted_customers
    WINDOW member AS (PARTITION BY customer_key)
    QUALIFY row_number() OVER (member ORDER BY stage = 'before') = 1
)
SELECT
    row_number() OVER (ORDER BY previous_id NULLS LAST, customer_key)::INTEGER AS customer_id,
    previous_id, customer_key, first_name, last_name, gender, marital_status, birth_date,
    CASE WHEN previous_id IS NULL THEN 'inserted' WHEN states > 1 THEN 'updated' ELSE 'kept' END AS action
FROM merged
