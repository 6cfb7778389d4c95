-- uses: loaded_sales
WITH months AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        count(*) FILTER (extracted_on < '2025-07-01') AS lines_before,
        count(*) AS lines_after,
        sum(sales_amount) AS sales_amount
    FROM loaded_sales
    GROUP BY order_month
)
SELECT
    order_month,
    CASE WHEN lines_before = 0 THEN 'added' WHEN lines_before < lines_after THEN 'replaced' ELSE 'kept' END AS action,
    lines_before, lines_after, sales_amount
FROM months
