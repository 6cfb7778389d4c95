-- uses: delivery_performance
SELECT * FROM delivery_performance
