-- uses: sales_detail
SELECT
    order_year AS year, product_line, maintenance_flag,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
    coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned
FROM sales_detail
GROUP BY ALL
