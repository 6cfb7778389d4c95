-- uses: rebuild_warehouse
SELECT
    row_number() OVER (ORDER BY table_name)::INTEGER AS position,
    'gold' AS table_schema, table_name, 'BASE TABLE' AS table_type, column_count, row_count
FROM rebuild_warehouse
JOIN (VALUES
    ('dim_category', 4), ('dim_customer', 7), ('dim_location', 3), ('dim_product', 5), ('dim_time', 10),
    ('fact_product_price', 6), ('fact_sales', 13)
) AS widths (table_name, column_count) USING (table_name)
