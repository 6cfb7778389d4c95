-- uses: sales_detail
WITH groups AS (
    SELECT category, region, order_year, count(*) AS line_count, list(days_to_ship ORDER BY days_to_ship) AS days
    FROM sales_detail
    GROUP BY category, region, order_year
)
SELECT
    * EXCLUDE (days), days[1] AS min_days,
    days[(50 * line_count + 99) // 100] AS p50_days,
    days[(90 * line_count + 99) // 100] AS p90_days,
    days[(99 * line_count + 99) // 100] AS p99_days,
    days[line_count] AS max_days
FROM groups
