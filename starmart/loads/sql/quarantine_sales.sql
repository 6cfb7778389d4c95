-- uses: screened_sales
SELECT
    sls_ord_num, customer_key, product_key, order_date, ship_date, due_date,
    quantity, sales_amount, unit_price, extracted_on, reasons
FROM screened_sales
WHERE reasons != '' AND file_name IS NULL
