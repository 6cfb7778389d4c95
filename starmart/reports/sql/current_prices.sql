-- uses: price_history
SELECT product_key, product_name, cost, price_start_date FROM price_history WHERE is_current
