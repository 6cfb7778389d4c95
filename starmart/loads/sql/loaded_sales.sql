-- uses: screened_sales, customer_locations, load_dim_location
SELECT s.* REPLACE (c.customer_key AS customer_key, p.product_key AS product_key), l.*
FROM screened_sales s
JOIN load_dim_customer c USING (customer_id)
JOIN load_dim_product p USING (product_id)
LEFT JOIN (SELECT * FROM customer_locations SEMI JOIN load_dim_location USING (country)) home
    ON home.customer_key = c.customer_key
JOIN load_dim_location l ON l.country = coalesce(home.country, 'Unknown')
WHERE reasons = '' AND file_name IS NULL
