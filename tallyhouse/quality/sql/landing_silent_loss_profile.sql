-- uses: landed_fields
SELECT uploaded_at, file_name, column_name, count(*) AS data_lines,
       count(*) FILTER (raw_value IS NULL) AS missing_fields,
       count(raw_value) FILTER (text IS NULL) AS null_tokens,
       count(text) FILTER (CASE kind WHEN 'date' THEN day IS NULL
                                     WHEN 'flag' THEN text NOT IN ('TRUE', 'FALSE')
                                     ELSE number <> try_cast(digits AS DECIMAL(38, 18)) END) AS altered
FROM landed_fields
GROUP BY ALL
