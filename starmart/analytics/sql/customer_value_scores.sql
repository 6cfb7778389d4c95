-- uses: normalized_sales
WITH customers AS (
    SELECT
        customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
        (DATE '2025-12-31' - max(order_date))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS order_count, sum(sales_amount) AS sales_amount
    FROM normalized_sales
    WHERE customer_key IS NOT NULL AND order_id IS NOT NULL AND sales_amount IS NOT NULL
        AND order_date BETWEEN '2003-01-01' AND '2025-12-31'
    GROUP BY customer_key
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM customers
