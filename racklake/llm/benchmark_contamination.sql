WITH document_words AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 13) AS span
    FROM benchmark
), item_windows AS (
    SELECT DISTINCT item_id, span,
           unnest([array_to_string(words[i:i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS passage
    FROM item_words
    WHERE span > 0
), document_windows AS (
    SELECT doc_id, span, unnest(range(1, len(words) - span + 2)) AS place,
           unnest([array_to_string(words[i:i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS passage
    FROM document_words, (SELECT DISTINCT span FROM item_windows)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + span)) AS word
    FROM document_windows JOIN item_windows USING (span, passage)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM document_words LEFT JOIN hits USING (doc_id)
