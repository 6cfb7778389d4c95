-- uses: loaded_sales
SELECT
    date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_key) AS customer_count,
    count(DISTINCT product_key) AS product_count, count(DISTINCT country) AS location_count,
    sum(sales_amount) AS sales_amount
FROM loaded_sales
GROUP BY order_month
