-- uses: landed_fields
SELECT folder, file_name, line_no, column_name, uploaded_at, raw_value,
       CASE WHEN digits IS NULL THEN 'not_a_number' ELSE 'overflow' END AS reason, line_text
FROM landed_fields
WHERE fails
