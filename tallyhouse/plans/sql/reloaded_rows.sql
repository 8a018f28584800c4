-- For each kind of file, the lines of the last upload that has it without a bad line.
-- uses: landed_rows
SELECT * FROM landed_rows
JOIN (
    SELECT file_name, max(uploaded_at) AS uploaded_at
    FROM landing_lines ANTI JOIN (SELECT * FROM landed_rows WHERE is_bad) USING (file_name, uploaded_at)
    GROUP BY ALL
) USING (file_name, uploaded_at)
