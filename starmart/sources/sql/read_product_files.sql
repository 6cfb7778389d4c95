-- uses: parsed_lines
SELECT
    f[1]::BIGINT AS prd_id, f[2] AS prd_key, f[3] AS prd_nm, f[4]::DECIMAL(18, 2) AS prd_cost, f[5] AS prd_line,
    f[6]::DATE AS prd_start_dt, f[7]::DATE AS prd_end_dt, malformed_line
FROM parsed_lines
WHERE feed = 'products'
