-- uses: loaded_sales
WITH lines AS (
    SELECT order_id, customer_key, product_key, country, order_date, quantity, sales_amount FROM loaded_sales
)
SELECT 'range' AS lookup, * FROM lines WHERE order_date BETWEEN '2023-11-15' AND '2024-02-29'
UNION ALL
SELECT 'calendar', * FROM lines WHERE order_date BETWEEN '2024-01-01' AND '2024-03-31' AND isodow(order_date) >= 6
