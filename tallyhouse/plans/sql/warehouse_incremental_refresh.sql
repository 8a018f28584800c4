-- uses: history_and_uploads as source_rows, keyed_versions
SELECT * FROM keyed_versions
WHERE coalesce(valid_to, valid_from) > (SELECT coalesce(max(loaded_at), '-infinity') FROM dept_sales)
