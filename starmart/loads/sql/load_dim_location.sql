-- uses: standard_locations
SELECT row_number() OVER (ORDER BY country)::INTEGER AS location_id, country, coalesce(region_name, 'Unknown') AS region
FROM (SELECT country FROM standard_locations UNION SELECT 'Unknown')
LEFT JOIN country_regions USING (country)
WHERE length(country) <= 100 AND coalesce(length(region_name), 0) <= 50
