-- uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(lowered_words[pos + 1:pos + 3], ' ') FOR pos IN range(greatest(len(lowered_words) - 2, 1))
    ]) AS shingle
    FROM document_words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), members AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM members one JOIN members other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id
    HAVING 100 * count(*) >= 90 * (max(one.n_shingles + other.n_shingles) - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, component_id, coalesce(degree, 0) AS n_links
FROM sizes
JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS degree FROM links GROUP BY doc_id) USING (doc_id)
