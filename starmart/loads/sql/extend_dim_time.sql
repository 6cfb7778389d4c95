-- uses: calendar_days
WITH years AS (
    SELECT DISTINCT year(unnest([order_date, ship_date, due_date])) AS y FROM crm_sales
),
days AS (
    SELECT full_date FROM calendar_days
    UNION
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE
    FROM years
    WHERE y BETWEEN 1 AND 9999
)
SELECT
    strftime(full_date, '%Y%m%d')::INTEGER AS date_id, full_date,
    day(full_date)::INTEGER AS day, month(full_date)::INTEGER AS month, year(full_date)::INTEGER AS year,
    quarter(full_date)::INTEGER AS quarter, (dayofweek(full_date) + 1)::INTEGER AS day_of_week,
    dayname(full_date) AS day_name, monthname(full_date) AS month_name,
    count(*) FILTER (dayofyear(full_date) = 1 OR dayname(full_date) = 'Sunday')
        OVER (PARTITION BY year(full_date) ORDER BY full_date)::INTEGER AS week_of_year,
    full_date NOT IN (SELECT full_date FROM calendar_days) AS added
FROM days
