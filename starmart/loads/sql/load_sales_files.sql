-- uses: delivered_sales, screened_sales
WITH lines AS (
    SELECT file_name, reasons, sales_amount, sales_amount - unit_cost::DECIMAL(19, 2) * quantity AS margin
    FROM screened_sales
    UNION ALL
    SELECT file_name, 'malformed', NULL, NULL FROM delivered_sales WHERE malformed_line IS NOT NULL
)
SELECT
    file_name,
    count(reasons) AS data_lines,
    count(*) FILTER (reasons = 'malformed') AS malformed_lines,
    count(*) FILTER (reasons NOT IN ('', 'malformed')) AS rejected_lines,
    count(*) FILTER (reasons = '') AS loaded_lines,
    coalesce(sum(sales_amount) FILTER (reasons = ''), 0) AS sales_amount,
    coalesce(sum(margin) FILTER (reasons = ''), 0) AS gross_margin
FROM (SELECT DISTINCT file_name FROM extract_lines WHERE feed = 'sales') LEFT JOIN lines USING (file_name)
GROUP BY file_name
