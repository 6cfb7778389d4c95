-- uses: sales_detail
SELECT
    category, region, order_year AS year,
    count(DISTINCT order_id) AS total_orders,
    (sum(days_to_ship) // count(*))::INTEGER AS avg_days_to_ship,
    (sum(days_to_due) // count(*))::INTEGER AS avg_days_to_due,
    ((100000 * count(*) FILTER (ship_date <= due_date) // count(*) + 5) // 10 * 0.01)::DECIMAL(5, 2) AS on_time_pct
FROM sales_detail
GROUP BY category, region, order_year
