-- uses: clean_customer_versions, newest_demographics
WITH RECURSIVE identities AS (
    SELECT DISTINCT customer_key, first_name, last_name, birth_date
    FROM clean_customer_versions JOIN newest_demographics USING (customer_key)
    WHERE birth_date BETWEEN '1900-01-02' AND '2025-12-31'
),
links AS (
    SELECT DISTINCT a.customer_key, b.customer_key AS neighbour
    FROM identities a JOIN identities b USING (first_name, last_name, birth_date)
    WHERE a.customer_key != b.customer_key
),
reached (customer_key, origin) AS (
    SELECT customer_key, customer_key FROM links GROUP BY customer_key HAVING customer_key < min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (customer_key)
)
SELECT customer_key, min(origin) AS group_key, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_key
