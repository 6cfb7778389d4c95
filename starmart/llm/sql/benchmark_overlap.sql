-- uses: lowered_documents
WITH texts AS (
    SELECT doc_id, regexp_extract_all(content, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lowered_documents
), items AS (
    SELECT item_id::VARCHAR AS item_id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark
    WHERE len(words) > 0
), windows AS (
    SELECT item_id, unnest([array_to_string(words[place:place + width - 1], ' ')
                            FOR place IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM items
), passages AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS first_word,
           unnest([array_to_string(words[place:place + width - 1], ' ')
                   FOR place IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM texts JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
), hits AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
