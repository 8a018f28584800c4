-- uses: accepted_rows as source_rows, joined_rows
SELECT * FROM joined_rows
WHERE insert_dts = (
    SELECT max(uploaded_at) FROM landing_lines
    WHERE uploaded_at NOT IN (SELECT uploaded_at FROM landed_rows WHERE is_bad)
)
