-- uses: split_lines, check_type_fit
WITH judged AS (
    SELECT *, len(fields) = len(names) AND line_id NOT IN (SELECT line_id FROM check_type_fit) AS sound
    FROM split_lines
    WHERE line_no != 1 AND line != ''
)
SELECT
    feed, file_name,
    if(sound, [nullif(field, '') FOR field IN fields], NULL) AS f,
    if(sound, NULL, line) AS malformed_line
FROM judged
