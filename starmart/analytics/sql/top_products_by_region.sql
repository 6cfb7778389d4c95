-- uses: sales_detail
SELECT
    region, order_year,
    row_number() OVER (
        PARTITION BY region, order_year ORDER BY sum(gross_margin) DESC, product_key
    )::INTEGER AS position,
    product_key, product_name,
    sum(quantity)::BIGINT AS quantity, sum(sales_amount) AS sales_amount, sum(gross_margin) AS gross_margin
FROM sales_detail
WHERE gross_margin IS NOT NULL
GROUP BY region, order_year, product_key, product_name
QUALIFY position <= 10
