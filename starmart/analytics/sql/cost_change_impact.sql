-- uses: price_history, sales_detail
WITH changes AS (
    SELECT
        product_key, price_start_date AS change_date,
        lag(cost) OVER (PARTITION BY product_key ORDER BY price_start_date) AS old_cost, cost AS new_cost
    FROM price_history
    QUALIFY old_cost != new_cost
)
SELECT
    c.product_key, change_date, old_cost, new_cost,
    coalesce(sum(quantity) FILTER (order_date < change_date), 0)::BIGINT AS quantity_before,
    coalesce(sum(quantity) FILTER (order_date >= change_date), 0)::BIGINT AS quantity_after,
    coalesce(sum(sales_amount) FILTER (order_date < change_date), 0) AS amount_before,
    coalesce(sum(sales_amount) FILTER (order_date >= change_date), 0) AS amount_after,
    coalesce(sum(gross_margin) FILTER (order_date < change_date), 0) AS margin_before,
    coalesce(sum(gross_margin) FILTER (order_date >= change_date), 0) AS margin_after
FROM changes c
LEFT JOIN sales_detail s ON s.product_key = c.product_key AND order_date BETWEEN change_date - 90 AND change_date + 89
GROUP BY c.product_key, change_date, old_cost, new_cost
