-- uses: delivered_sales
SELECT * EXCLUDE (file_name) FROM delivered_sales
