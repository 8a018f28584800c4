-- uses: document_words
WITH bytes AS (
    SELECT doc_id, unnest(range(len(codes))) AS pos, unnest(codes) AS code
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS codes FROM document_words)
), windows AS (
    SELECT *, string_agg(code, '') OVER (
        PARTITION BY doc_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING
    ) AS content
    FROM bytes
), judged AS (
    SELECT doc_id, pos, code,
           length(content) = 200 AND row_number() OVER (PARTITION BY content ORDER BY doc_id, pos) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY pos ROWS 99 PRECEDING) AS removed FROM judged
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY pos) AS opens_span FROM covered
)
SELECT doc_id, count(pos) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens_span) AS n_spans,
       sha256(unhex(coalesce(string_agg(code, '' ORDER BY pos) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
