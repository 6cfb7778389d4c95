-- uses: sales_detail
WITH sold AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month, sum(sales_amount) AS amount
    FROM sales_detail
    GROUP BY 1, 2
),
months AS (
    SELECT DISTINCT
        category,
        unnest(generate_series(
            min(order_month) OVER (), max(order_month) OVER (), INTERVAL 1 MONTH
        ))::DATE AS order_month
    FROM sold
)
SELECT
    category, order_month, coalesce(amount, 0) AS sales_amount,
    sum(sales_amount) OVER (PARTITION BY category, year(order_month) ORDER BY order_month) AS year_to_date,
    lag(sales_amount) OVER (PARTITION BY category, month(order_month) ORDER BY order_month) AS prior_year_amount,
    if(prior_year_amount > 0, 100 * (sales_amount - prior_year_amount) / prior_year_amount, NULL) AS growth_pct
FROM months LEFT JOIN sold USING (category, order_month)
