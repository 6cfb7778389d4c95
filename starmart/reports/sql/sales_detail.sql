-- uses: loaded_sales
SELECT
    order_id, s.customer_key, first_name, last_name, gender, marital_status, birth_date,
    s.product_key, product_name, product_line, category, subcategory, maintenance_flag,
    order_date, year(order_date)::INTEGER AS order_year, quarter(order_date)::INTEGER AS order_quarter,
    monthname(order_date) AS order_month, dayname(order_date) AS order_day_name, ship_date, due_date,
    country, s.region, quantity, sales_amount, unit_price, unit_cost,
    (sales_amount - unit_cost::DECIMAL(19, 2) * quantity)::DECIMAL(30, 2) AS gross_margin,
    (ship_date - order_date)::INTEGER AS days_to_ship, (due_date - order_date)::INTEGER AS days_to_due
FROM loaded_sales s
JOIN load_dim_customer USING (customer_id)
JOIN load_dim_product USING (product_id)
JOIN load_dim_category USING (category_id)
