-- uses: calendar_days
WITH days AS (
    SELECT
        full_date,
        greatest(full_date - dayofweek(full_date)::INTEGER, make_date(year(full_date), 1, 1)) AS week_start
    FROM calendar_days
),
events AS (
    SELECT unnest(['ordered', 'shipped', 'due']) AS role, unnest([order_date, ship_date, due_date]) AS full_date, *
    FROM crm_sales
)
SELECT
    year(week_start)::INTEGER AS year,
    row_number() OVER (PARTITION BY year(week_start) ORDER BY week_start)::INTEGER AS week_of_year,
    week_start, count(DISTINCT full_date)::INTEGER AS day_count,
    count(*) FILTER (role = 'ordered') AS ordered_lines,
    count(*) FILTER (role = 'shipped') AS shipped_lines,
    count(*) FILTER (role = 'due') AS due_lines,
    coalesce(sum(sales_amount) FILTER (role = 'ordered'), 0) AS ordered_amount,
    coalesce(sum(sales_amount) FILTER (role = 'shipped'), 0) AS shipped_amount
FROM days LEFT JOIN events USING (full_date)
GROUP BY week_start
