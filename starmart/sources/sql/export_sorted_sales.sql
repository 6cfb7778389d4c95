-- uses: normalized_sales
SELECT
    row_number() OVER (
        ORDER BY order_date NULLS FIRST, order_id NULLS FIRST, product_key NULLS FIRST,
            quantity NULLS FIRST, sales_amount NULLS FIRST
    ) AS position,
    order_date, order_id, product_key, quantity, sales_amount
FROM normalized_sales
