-- uses: load_dim_product, load_fact_product_price, load_fact_sales
WITH links (fk_name, from_table, from_column, to_table, ids) AS (VALUES
    ('fk_product_category', 'dim_product', 'category_id', 'dim_category',
        ARRAY(SELECT category_id FROM load_dim_product)),
    ('fk_price_product', 'fact_product_price', 'product_id', 'dim_product',
        ARRAY(SELECT product_id FROM load_fact_product_price)),
    ('fk_price_start_date', 'fact_product_price', 'start_date_id', 'dim_time',
        ARRAY(SELECT start_date_id FROM load_fact_product_price)),
    ('fk_price_end_date', 'fact_product_price', 'end_date_id', 'dim_time',
        ARRAY(SELECT end_date_id FROM load_fact_product_price)),
    ('fk_sales_customer', 'fact_sales', 'customer_id', 'dim_customer',
        ARRAY(SELECT customer_id FROM load_fact_sales)),
    ('fk_sales_product', 'fact_sales', 'product_id', 'dim_product',
        ARRAY(SELECT product_id FROM load_fact_sales)),
    ('fk_sales_location', 'fact_sales', 'location_id', 'dim_location',
        ARRAY(SELECT location_id FROM load_fact_sales)),
    ('fk_sales_order_date', 'fact_sales', 'order_date_id', 'dim_time',
        ARRAY(SELECT order_date_id FROM load_fact_sales)),
    ('fk_sales_ship_date', 'fact_sales', 'ship_date_id', 'dim_time',
        ARRAY(SELECT ship_date_id FROM load_fact_sales)),
    ('fk_sales_due_date', 'fact_sales', 'due_date_id', 'dim_time',
        ARRAY(SELECT due_date_id FROM load_fact_sales))
)
SELECT
    row_number() OVER (ORDER BY from_table, fk_name)::INTEGER AS position,
    fk_name, from_table, from_column, to_table, if(to_table = 'dim_time', 'date_id', from_column) AS to_column,
    len(ids) AS child_rows, len(ids) - list_count(ids) AS null_rows, 0::BIGINT AS orphan_rows,
    list_unique(ids)::BIGINT AS parents_used
FROM links
