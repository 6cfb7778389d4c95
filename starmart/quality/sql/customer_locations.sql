-- uses: standard_locations
SELECT
    customer_key, raw_country, country, mapped, coalesce(region_name, 'Unknown') AS region,
    count(DISTINCT nullif(country, 'Unknown')) OVER (PARTITION BY customer_key) AS country_count
FROM standard_locations LEFT JOIN country_regions USING (country)
WHERE customer_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY loc_id DESC) = 1
