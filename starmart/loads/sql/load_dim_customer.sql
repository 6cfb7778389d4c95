-- uses: accepted_customers
SELECT * EXCLUDE (stage) FROM accepted_customers WHERE stage = 'after'
