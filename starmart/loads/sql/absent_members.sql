-- uses: normalized_sales, clean_customer_versions, clean_product_versions
WITH waiting AS (
    SELECT 'customer' AS member_type, customer_key AS business_key, extracted_on, sales_amount
    FROM normalized_sales ANTI JOIN clean_customer_versions USING (customer_key)
    UNION ALL
    SELECT 'product', product_key, extracted_on, sales_amount
    FROM normalized_sales ANTI JOIN clean_product_versions USING (product_key)
)
SELECT
    member_type, business_key, count(*) AS line_count,
    min(extracted_on) AS first_extracted_on, sum(sales_amount) AS sales_amount
FROM waiting
WHERE business_key IS NOT NULL
GROUP BY member_type, business_key
