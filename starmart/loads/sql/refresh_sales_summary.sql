-- uses: sales_detail
SELECT
    date_trunc('month', order_date)::DATE AS order_month, product_key, country,
    count(*) AS line_count, count(*) FILTER (ship_date <= due_date) AS on_time_lines,
    sum(quantity)::BIGINT AS quantity, sum(sales_amount) AS sales_amount,
    sum(sales_amount) FILTER (unit_cost IS NOT NULL) AS costed_amount, sum(gross_margin) AS costed_margin
FROM sales_detail
GROUP BY 1, 2, 3
