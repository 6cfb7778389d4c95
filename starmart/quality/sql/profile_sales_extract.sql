WITH cells (column_name, magnitude, shown) AS (
    SELECT 'sls_ord_num', 0, sls_ord_num FROM crm_sales
    UNION ALL SELECT 'customer_key', 0, customer_key FROM crm_sales
    UNION ALL SELECT 'product_key', 0, product_key FROM crm_sales
    UNION ALL SELECT 'order_date', 0, order_date::VARCHAR FROM crm_sales
    UNION ALL SELECT 'ship_date', 0, ship_date::VARCHAR FROM crm_sales
    UNION ALL SELECT 'due_date', 0, due_date::VARCHAR FROM crm_sales
    UNION ALL SELECT 'quantity', quantity, quantity::VARCHAR FROM crm_sales
    UNION ALL SELECT 'sales_amount', sales_amount, sales_amount::VARCHAR FROM crm_sales
    UNION ALL SELECT 'unit_price', unit_price, unit_price::VARCHAR FROM crm_sales
    UNION ALL SELECT 'extracted_on', 0, extracted_on::VARCHAR FROM crm_sales
),
counted AS (
    SELECT *, count(*) AS n FROM cells WHERE shown IS NOT NULL GROUP BY ALL
)
SELECT
    column_name,
    (SELECT count(*) FROM crm_sales) AS row_count,
    ((SELECT count(*) FROM crm_sales) - coalesce(sum(n), 0))::BIGINT AS null_count,
    count(n) AS distinct_count,
    first(shown ORDER BY magnitude, shown) AS min_value,
    last(shown ORDER BY magnitude, shown) AS max_value,
    first(shown ORDER BY n DESC, magnitude, shown) AS top_value,
    coalesce(max(n), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE crm_sales)) LEFT JOIN counted USING (column_name)
GROUP BY column_name
