-- uses: screened_sales
WITH lines AS (
    SELECT order_id, sales_amount, reasons AS faults FROM screened_sales WHERE file_name IS NULL AND order_id != ''
),
asked AS (
    SELECT order_id FROM lines WHERE faults != '' UNION VALUES ('ON0000000007'), ('ON-NONE')
),
totals AS (
    SELECT
        order_id,
        count(*) FILTER (faults = '') AS loaded_lines,
        count(*) FILTER (faults != '') AS rejected_lines,
        coalesce(sum(sales_amount) FILTER (faults = ''), 0) AS loaded_amount,
        coalesce(sum(sales_amount) FILTER (faults != ''), 0) AS rejected_amount,
        string_split(string_agg(faults, ','), ',') AS given
    FROM asked LEFT JOIN lines USING (order_id)
    GROUP BY order_id
)
SELECT
    order_id,
    CASE
        WHEN loaded_lines > 0 AND rejected_lines > 0 THEN 'partial'
        WHEN loaded_lines > 0 THEN 'loaded'
        WHEN rejected_lines > 0 THEN 'rejected'
        ELSE 'unknown'
    END AS status,
    loaded_lines, rejected_lines, loaded_amount, rejected_amount,
    nullif(array_to_string([
        reason FOR reason IN [
            'order_id', 'customer', 'product', 'order_date', 'ship_date', 'due_date',
            'quantity', 'sales_amount', 'unit_price'
        ] IF list_contains(given, reason)
    ], ','), '') AS reasons
FROM totals
