-- uses: normalized_sales, versions_in_force
SELECT order_id, product_key, order_date, quantity, sales_amount, prd_id, cost_start_date, unit_cost
FROM normalized_sales
LEFT JOIN (SELECT * FROM versions_in_force WHERE stage = 'after') USING (product_key, order_date)
