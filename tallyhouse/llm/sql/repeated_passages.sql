-- uses: document_words
WITH windows AS (
    SELECT doc_id, len(words) AS size, unnest(range(len(words))) AS pos, unnest(words) AS word,
           unnest([array_to_string(words[pos + 1:pos + 20], ' ') FOR pos IN range(len(words))]) AS content
    FROM document_words
), judged AS (
    SELECT *, pos + 20 <= size AND row_number() OVER (PARTITION BY content ORDER BY doc_id, pos) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY pos ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(pos) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY pos) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
