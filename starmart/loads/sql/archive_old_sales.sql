-- uses: loaded_sales
WITH lines AS (
    SELECT *, max(greatest(order_date, ship_date)) OVER (PARTITION BY order_id) < '2020-01-01' AS expired
    FROM loaded_sales
)
SELECT
    customer_key,
    count(*) FILTER (expired) AS archived_lines,
    count(*) FILTER (NOT expired) AS live_lines,
    sum(if(expired, sales_amount, 0))::DECIMAL(38, 2) AS archived_amount,
    sum(if(expired, 0, sales_amount))::DECIMAL(38, 2) AS live_amount,
    bool_and(expired) AS removed
FROM lines
GROUP BY customer_key
HAVING bool_or(expired)
