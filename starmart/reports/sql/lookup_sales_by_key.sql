-- uses: loaded_sales
WITH lines AS (
    SELECT order_id, customer_key, product_key, country, order_date, quantity, sales_amount FROM loaded_sales
)
SELECT 'customer' AS lookup, * FROM lines WHERE customer_key = 'KD000000001'
UNION ALL SELECT 'product', * FROM lines WHERE product_key IN ('RG-RO-B0000002', 'WE-HT-C0000003')
UNION ALL SELECT 'location', * FROM lines WHERE country = 'Ponurua'
UNION ALL SELECT 'order', * FROM lines WHERE order_id IN (SELECT order_id FROM lines WHERE quantity < 0)
