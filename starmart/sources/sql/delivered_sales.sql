-- uses: parsed_lines
SELECT
    file_name, f[1] AS sls_ord_num, f[2] AS customer_key, f[3] AS product_key,
    f[4]::DATE AS order_date, f[5]::DATE AS ship_date, f[6]::DATE AS due_date, f[7]::INTEGER AS quantity,
    f[8]::DECIMAL(18, 2) AS sales_amount, f[9]::DECIMAL(18, 2) AS unit_price, malformed_line
FROM parsed_lines
WHERE feed = 'sales'
