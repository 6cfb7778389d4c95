-- uses: normalized_sales, versions_in_force
SELECT
    order_id, product_key, order_date, quantity, b.unit_cost AS old_unit_cost, a.unit_cost AS new_unit_cost,
    ((b.unit_cost::DECIMAL(19, 2) - a.unit_cost) * quantity)::DECIMAL(30, 2) AS margin_change
FROM normalized_sales
LEFT JOIN (SELECT * FROM versions_in_force WHERE stage = 'before') b USING (product_key, order_date)
LEFT JOIN (SELECT * FROM versions_in_force WHERE stage = 'after') a USING (product_key, order_date)
WHERE extracted_on < '2024-01-01' AND a.unit_cost IS DISTINCT FROM b.unit_cost
