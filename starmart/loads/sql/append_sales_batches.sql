-- uses: screened_sales
WITH lines AS (
    SELECT *, CASE WHEN year(extracted_on) < 2024 THEN 1 WHEN year(extracted_on) = 2024 THEN 2 ELSE 3 END AS batch_no
    FROM screened_sales
    WHERE file_name IS NULL
)
SELECT
    batch_no,
    count(reasons) AS source_lines,
    count(*) FILTER (reasons = '') AS loaded_lines,
    count(*) FILTER (reasons != '') AS rejected_lines,
    coalesce(sum(sales_amount) FILTER (reasons = ''), 0) AS sales_amount,
    min(order_date) FILTER (reasons = '') AS first_order_date,
    max(order_date) FILTER (reasons = '') AS last_order_date
FROM (VALUES (1), (2), (3)) AS batches (batch_no) LEFT JOIN lines USING (batch_no)
GROUP BY batch_no
