-- uses: normalized_sales
WITH ranked AS (
    SELECT
        product_key, sum(sales_amount) AS amount,
        row_number() OVER best_first AS position, sum(amount) OVER best_first AS through, sum(amount) OVER () AS total
    FROM normalized_sales
    WHERE product_key IS NOT NULL
    GROUP BY product_key
    HAVING amount > 0
    WINDOW best_first AS (ORDER BY amount DESC, product_key)
)
SELECT
    product_key, amount AS sales_amount, position, through / total AS cumulative_share,
    CASE WHEN through - amount < 0.8 * total THEN 'A' WHEN through - amount < 0.95 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
