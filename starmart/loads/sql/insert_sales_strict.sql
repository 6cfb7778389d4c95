WITH judged AS (
    SELECT
        *,
        length(trim(sls_ord_num, ' ')) BETWEEN 1 AND 20
        AND length(trim(customer_key, ' ')) BETWEEN 1 AND 50
        AND length(trim(product_key, ' ')) BETWEEN 1 AND 50
        AND order_date BETWEEN '2003-01-01' AND '2025-12-31'
        AND ship_date BETWEEN '2003-01-01' AND '2025-12-31'
        AND due_date BETWEEN '2003-01-01' AND '2025-12-31'
        AND quantity IS NOT NULL AND sales_amount IS NOT NULL AND unit_price IS NOT NULL AS sound
    FROM crm_sales
)
SELECT
    extracted_on,
    count(*) AS source_lines,
    count(*) FILTER (sound IS NOT TRUE) AS violating_lines,
    if(violating_lines = 0, 'inserted', 'refused') AS status,
    if(violating_lines = 0, count(*), 0) AS stored_lines,
    if(violating_lines = 0, sum(sales_amount), 0) AS stored_amount
FROM judged
GROUP BY extracted_on
