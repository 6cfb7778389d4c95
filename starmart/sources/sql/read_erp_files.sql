-- uses: parsed_lines
SELECT
    feed, f[1]::BIGINT AS record_id, f[2] AS customer_key,
    if(feed = 'demographics', f[3], NULL)::DATE AS birth_date,
    f[4] AS gender,
    if(feed = 'locations', f[3], NULL) AS country,
    malformed_line
FROM parsed_lines
WHERE feed IN ('demographics', 'locations')
