-- uses: sales_detail, calendar_days
WITH days AS (
    SELECT region, unnest(generate_series(
        min(min(order_date)) OVER (), max(max(order_date)) OVER (), INTERVAL 1 DAY
    ))::DATE AS backlog_date
    FROM sales_detail
    GROUP BY region
),
waiting AS (
    SELECT region, full_date AS backlog_date, due_date, sales_amount
    FROM sales_detail JOIN calendar_days ON order_date <= full_date AND full_date < ship_date
)
SELECT
    region, backlog_date, count(due_date) AS open_lines,
    count(*) FILTER (due_date <= backlog_date) AS overdue_lines, coalesce(sum(sales_amount), 0) AS open_amount
FROM days LEFT JOIN waiting USING (region, backlog_date)
GROUP BY region, backlog_date
