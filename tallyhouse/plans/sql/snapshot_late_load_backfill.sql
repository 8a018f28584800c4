-- uses: loaded_rows as source_rows, keyed_versions
SELECT * FROM keyed_versions
SEMI JOIN (
    SELECT * FROM observed_facts
    WHERE loaded_at = (SELECT DISTINCT loaded_at FROM dept_sales ORDER BY loaded_at DESC LIMIT 1 OFFSET 1)
) USING (store_id, dept_id, date_id)
