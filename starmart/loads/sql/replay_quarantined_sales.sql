-- uses: loaded_sales
WITH lines AS (
    SELECT
        *,
        customer_key IN (SELECT customer_key FROM accepted_customers WHERE stage = 'before') AS had_customer,
        product_key IN (SELECT product_key FROM accepted_products WHERE stage = 'before') AS had_product
    FROM loaded_sales
    WHERE extracted_on < '2024-01-01'
)
SELECT
    order_id, customer_key, product_key, order_date, quantity, sales_amount, unit_cost,
    CASE WHEN had_product THEN 'customer' WHEN had_customer THEN 'product' ELSE 'both' END AS waited_for
FROM lines
WHERE NOT (had_customer AND had_product)
