-- uses: loaded_sales
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(DISTINCT sign(year(extracted_on) - 2024)) AS folders_before, 1::BIGINT AS folders_after,
    count(*) AS line_count, sum(sales_amount) AS sales_amount
FROM loaded_sales
GROUP BY order_month
