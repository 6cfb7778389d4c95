-- uses: feed_layouts
SELECT
    *,
    if(ends_with(line_text, chr(13)), left(line_text, length(line_text) - 1), line_text) AS line,
    string_split(line, ',') AS fields
FROM extract_lines JOIN feed_layouts USING (feed)
