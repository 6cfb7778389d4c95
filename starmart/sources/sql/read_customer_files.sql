-- uses: parsed_lines
SELECT
    f[1]::BIGINT AS cst_id, f[2] AS cst_key, f[3] AS cst_firstname, f[4] AS cst_lastname, f[5] AS gender,
    f[6] AS marital_status, f[7]::DATE AS updated_on, malformed_line
FROM parsed_lines
WHERE feed = 'customers'
