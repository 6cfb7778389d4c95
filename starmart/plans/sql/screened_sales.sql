-- uses: delivered_sales, load_dim_customer, load_dim_product, price_history
-- The lines of the typed extract have no file name; those of delivered files do.
WITH lines AS (
    SELECT * FROM crm_sales
    UNION ALL BY NAME
    SELECT * EXCLUDE (malformed_line) FROM delivered_sales WHERE malformed_line IS NULL
)
SELECT
    s.*, upper(trim(sls_ord_num, ' ')) AS order_id, customer_id, product_id, h.cost AS unit_cost,
    concat_ws(',',
        if(length(order_id) BETWEEN 1 AND 20, NULL, 'order_id'),
        if(customer_id IS NULL, 'customer', NULL),
        if(product_id IS NULL, 'product', NULL),
        if(order_date BETWEEN '2003-01-01' AND '2025-12-31', NULL, 'order_date'),
        if(ship_date BETWEEN '2003-01-01' AND '2025-12-31', NULL, 'ship_date'),
        if(due_date BETWEEN '2003-01-01' AND '2025-12-31', NULL, 'due_date'),
        if(quantity IS NULL, 'quantity', NULL),
        if(sales_amount IS NULL, 'sales_amount', NULL),
        if(unit_price IS NULL, 'unit_price', NULL)
    ) AS reasons
FROM lines s
LEFT JOIN load_dim_customer c ON c.customer_key = upper(trim(s.customer_key, ' '))
LEFT JOIN load_dim_product p ON p.product_key = upper(trim(s.product_key, ' '))
LEFT JOIN price_history h
    ON h.product_key = p.product_key AND order_date BETWEEN price_start_date AND coalesce(price_end_date, 'infinity')
