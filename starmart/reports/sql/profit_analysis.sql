-- uses: sales_detail
SELECT
    order_id, product_name, category, order_date, first_name || ' ' || last_name AS customer_name, country, region,
    quantity, unit_price, sales_amount, unit_cost, gross_margin
FROM sales_detail
