-- uses: accepted_products
SELECT * EXCLUDE (stage) FROM accepted_products WHERE stage = 'after'
