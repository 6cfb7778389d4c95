-- uses: normalized_sales
WITH dated AS (
    SELECT *, min(extracted_on) OVER (
        PARTITION BY order_id, customer_key, product_key, order_date, ship_date, due_date,
            quantity, sales_amount, unit_price
    ) AS first_seen
    FROM normalized_sales
)
SELECT
    * EXCLUDE (extracted_on, first_seen),
    count(*) AS copies, count(DISTINCT extracted_on) AS deliveries,
    min(extracted_on) AS first_extracted_on, max(extracted_on) AS last_extracted_on,
    count(*) FILTER (extracted_on > first_seen) AS resent_copies
FROM dated
GROUP BY ALL
HAVING count(*) > 1
