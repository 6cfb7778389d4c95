-- uses: parsed_lines
SELECT f[1] AS id, f[2] AS cat, f[3] AS subcat, f[4] AS maintenance, malformed_line
FROM parsed_lines
WHERE feed = 'categories'
