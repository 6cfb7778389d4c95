SELECT
    order_date, count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sales_amount), 0) AS sales_amount,
    count(*) FILTER (extracted_on - order_date > 30) AS late_lines,
    coalesce(sum(sales_amount) FILTER (extracted_on - order_date > 30), 0) AS late_amount,
    max(extracted_on) AS last_extracted_on
FROM crm_sales
WHERE order_date BETWEEN '2003-01-01' AND '2025-12-31'
GROUP BY order_date
