-- uses: sales_detail
SELECT * FROM sales_detail
