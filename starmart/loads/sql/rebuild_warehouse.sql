-- uses: calendar_days, load_fact_product_price, load_fact_sales
SELECT
    'dim_time' AS table_name, count(*) AS row_count,
    strftime(min(full_date), '%Y%m%d')::INTEGER AS first_date_id,
    strftime(max(full_date), '%Y%m%d')::INTEGER AS last_date_id,
    NULL::DECIMAL(38, 2) AS total_amount
FROM calendar_days
UNION ALL SELECT 'dim_category', count(*), NULL, NULL, NULL FROM load_dim_category
UNION ALL SELECT 'dim_customer', count(*), NULL, NULL, NULL FROM load_dim_customer
UNION ALL SELECT 'dim_location', count(*), NULL, NULL, NULL FROM load_dim_location
UNION ALL SELECT 'dim_product', count(*), NULL, NULL, NULL FROM load_dim_product
UNION ALL
SELECT 'fact_product_price', count(*), min(start_date_id), max(start_date_id), sum(cost) FROM load_fact_product_price
UNION ALL
SELECT 'fact_sales', count(*), min(order_date_id), max(order_date_id), sum(sales_amount) FROM load_fact_sales
