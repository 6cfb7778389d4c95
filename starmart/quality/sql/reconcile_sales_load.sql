-- uses: screened_sales
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS source_lines,
    count(*) FILTER (reasons = '') AS loaded_lines,
    count(*) FILTER (reasons != '') AS rejected_lines,
    coalesce(sum(sales_amount), 0) AS source_amount,
    coalesce(sum(sales_amount) FILTER (reasons = ''), 0) AS loaded_amount,
    coalesce(sum(sales_amount) FILTER (reasons != ''), 0) AS rejected_amount,
    count(*) FILTER (reasons = '' AND unit_cost IS NULL) AS uncosted_lines
FROM screened_sales
WHERE file_name IS NULL
GROUP BY order_month
