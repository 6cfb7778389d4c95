-- uses: sales_detail
SELECT
    CASE grouping(category, subcategory, order_year)
        WHEN 0 THEN 'year' WHEN 1 THEN 'subcategory' WHEN 3 THEN 'category' ELSE 'total'
    END AS level,
    category, subcategory, order_year,
    count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS quantity, sum(sales_amount) AS sales_amount,
    count(*) FILTER (unit_cost IS NULL) AS uncosted_lines, sum(gross_margin) AS gross_margin,
    100 * sum(gross_margin) / nullif(sum(sales_amount) FILTER (unit_cost IS NOT NULL), 0) AS margin_pct,
    sum(sales_amount) / nullif(sum(quantity), 0) AS avg_unit_price
FROM sales_detail
GROUP BY ROLLUP (category, subcategory, order_year)
HAVING count(*) > 0
