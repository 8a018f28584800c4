-- Each document's words between ASCII white space, as written and with A to Z in lower case.
SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
       regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS lowered_words
FROM (
    SELECT doc_id, coalesce(text, '') AS text,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
)
