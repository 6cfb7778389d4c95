-- uses: loaded_sales
SELECT
    stage, date_trunc('month', order_date)::DATE AS order_month, region,
    count(*) AS line_count, count(DISTINCT order_id) AS order_count, sum(sales_amount) AS sales_amount
FROM loaded_sales
JOIN (VALUES ('before'), ('during'), ('after')) stages (stage) ON stage = 'after' OR extracted_on < '2025-07-01'
WHERE year(order_date) = 2025
GROUP BY ALL
