-- uses: split_lines
SELECT
    feed, file_name,
    count(*) AS total_lines,
    count(*) FILTER (line != line_text) AS crlf_lines,
    bool_or(line_no = 1 AND lower(line) = header) AS header_ok,
    count(*) FILTER (line_no != 1 AND line = '') AS empty_lines,
    count(*) FILTER (line_no != 1 AND line != '' AND len(fields) < len(names)) AS short_lines,
    count(*) FILTER (line_no != 1 AND len(fields) > len(names)) AS long_lines
FROM split_lines
GROUP BY feed, file_name
