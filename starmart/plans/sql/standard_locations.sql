SELECT
    loc_id, nullif(upper(trim(customer_key, ' ')), '') AS customer_key, l.country AS raw_country,
    coalesce(s.country, nullif(trim(l.country, ' '), ''), 'Unknown') AS country,
    s.country IS NOT NULL AS mapped
FROM erp_locations l LEFT JOIN country_synonyms s ON s.spelling = nullif(upper(trim(l.country, ' ')), '')
