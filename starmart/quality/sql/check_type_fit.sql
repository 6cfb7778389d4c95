-- uses: split_lines
WITH cells AS (
    SELECT line_id, feed, unnest(names) AS column_name, unnest(types) AS kind, unnest(fields) AS raw_value
    FROM split_lines
    WHERE line_no != 1 AND len(fields) = len(names)
)
SELECT
    line_id, feed, column_name, raw_value,
    CASE
        WHEN NOT CASE kind
            WHEN 'money' THEN regexp_full_match(raw_value, '-?[0-9]+([.][0-9][0-9]?)?')
            WHEN 'date' THEN regexp_full_match(raw_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            ELSE regexp_full_match(raw_value, '-?[0-9]+')
        END THEN 'unparsable'
        WHEN CASE kind
            WHEN 'money' THEN try_cast(raw_value AS DECIMAL(18, 2)) IS NULL
            WHEN 'date' THEN try_cast(raw_value AS DATE) IS NULL OR raw_value < '0001'
            WHEN 'int' THEN try_cast(raw_value AS INTEGER) IS NULL
            ELSE try_cast(raw_value AS BIGINT) IS NULL
        END THEN 'out_of_range'
    END AS problem
FROM cells
WHERE kind != 'text' AND raw_value != '' AND problem IS NOT NULL
