-- uses: normalized_sales
SELECT
    order_id, count(*) AS line_count, sum(sales_amount) AS sales_amount,
    min(order_date) AS order_date, max(ship_date) AS last_ship_date, count(DISTINCT ship_date) AS shipment_count,
    count(*) FILTER (ship_date > due_date) AS late_lines,
    if(count(ship_date) = count(*), max(ship_date) - min(order_date), NULL)::INTEGER AS days_to_complete,
    count(*) FILTER (ship_date <= due_date) = count(*) AS on_time
FROM normalized_sales
WHERE order_id IS NOT NULL
GROUP BY order_id
