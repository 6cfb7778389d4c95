-- uses: load_fact_sales
SELECT
    order_id, customer_key, product_key, country, order_date_id, ship_date_id, due_date_id,
    quantity, sales_amount, unit_price, unit_cost, days_to_ship, days_to_due
FROM load_fact_sales
