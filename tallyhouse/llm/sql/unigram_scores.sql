-- The columns of the language model scores that depend on single words only. A space stands for the end token.
-- The table id_checksums holds the CRC-32 of each doc_id as text.
-- uses: document_words
WITH tokens AS (
    SELECT doc_id, crc32 % 7 = 2 AS held_out, unnest(list_append(lowered_words, ' ')) AS token
    FROM document_words JOIN id_checksums USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0) AS train_tokens, count(*) AS n_distinct FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + n_distinct + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
