-- uses: calendar_days, repaired_periods
SELECT
    product_key, full_date AS month_end, cost, start_date AS cost_start_date,
    (cost::DECIMAL(19, 2) - lag(cost) OVER (PARTITION BY product_key ORDER BY full_date))::DECIMAL(19, 2) AS cost_change
FROM repaired_periods JOIN calendar_days ON full_date BETWEEN start_date AND coalesce(end_date, 'infinity')
WHERE stage = 'after' AND full_date = last_day(full_date)
