-- uses: loaded_sales
SELECT
    order_id, customer_id, product_id,
    strftime(order_date, '%Y%m%d')::INTEGER AS order_date_id,
    strftime(ship_date, '%Y%m%d')::INTEGER AS ship_date_id,
    strftime(due_date, '%Y%m%d')::INTEGER AS due_date_id,
    location_id, quantity, sales_amount, unit_price, unit_cost,
    (ship_date - order_date)::INTEGER AS days_to_ship,
    (due_date - order_date)::INTEGER AS days_to_due,
    customer_key, product_key, country
FROM loaded_sales
