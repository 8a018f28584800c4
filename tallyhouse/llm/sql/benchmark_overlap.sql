-- uses: document_words
WITH docs AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM document_words
), items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words, least(len(words), 13) AS width
    FROM benchmark
), phrases AS (
    SELECT item_id, width,
           unnest([
               array_to_string(words[pos + 1:pos + width], ' ') FOR pos IN range(len(words) - width + 1)
           ]) AS content
    FROM items WHERE len(words) > 0
), windows AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS pos,
           unnest([
               array_to_string(words[pos + 1:pos + width], ' ') FOR pos IN range(len(words) - width + 1)
           ]) AS content
    FROM docs, (SELECT DISTINCT width FROM phrases)
), hits AS (
    SELECT doc_id, item_id, unnest(range(pos, pos + width)) AS word FROM windows JOIN phrases USING (content)
)
SELECT doc_id, max(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
