-- uses: normalized_sales
SELECT
    order_id, customer_key, product_key, order_date, quantity, unit_price, sales_amount,
    concat_ws(',',
        if(sales_amount != unit_price::DECIMAL(19, 2) * quantity, 'amount', NULL),
        if(unit_price <= 0, 'price', NULL),
        if(ship_date < order_date, 'ship_date', NULL),
        if(due_date < order_date, 'due_date', NULL),
        if(order_id IS NOT NULL AND count(DISTINCT customer_key) OVER (PARTITION BY order_id) > 1, 'mixed_order', NULL)
    ) AS problems
FROM normalized_sales
QUALIFY problems != ''
