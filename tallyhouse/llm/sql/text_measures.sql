-- The columns of the quality verdicts that don't depend on the model.
-- uses: document_words
WITH windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS pos,
           unnest([array_to_string(words[pos:pos + 2], ' ') FOR pos IN range(1, len(words) - 1)]) AS content
    FROM document_words
), repeated AS (
    SELECT doc_id, count(DISTINCT pos + step) AS n_covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)
