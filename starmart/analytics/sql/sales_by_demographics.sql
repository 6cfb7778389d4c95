-- uses: sales_detail
WITH aged AS (
    SELECT
        *,
        year(order_date) - year(birth_date)
            - (strftime(order_date, '%m%d') < strftime(birth_date, '%m%d'))::INTEGER AS age
    FROM sales_detail
)
SELECT
    category, gender, coalesce(marital_status, 'Unknown') AS marital_status,
    CASE
        WHEN age BETWEEN 0 AND 29 THEN 'under 30'
        WHEN age BETWEEN 30 AND 44 THEN '30-44'
        WHEN age BETWEEN 45 AND 59 THEN '45-59'
        WHEN age BETWEEN 60 AND 110 THEN '60+'
        ELSE 'Unknown'
    END AS age_band,
    count(DISTINCT customer_key) AS customer_count, count(DISTINCT order_id) AS order_count,
    sum(sales_amount) AS sales_amount, sum(gross_margin) AS gross_margin
FROM aged
GROUP BY 1, 2, 3, 4
