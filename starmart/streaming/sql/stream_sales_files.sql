-- uses: read_sales_files
SELECT
    if(malformed_line IS NULL, 'staged', 'malformed') AS status, date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS line_count, sum(sales_amount) AS sales_amount
FROM read_sales_files
GROUP BY status, order_month
