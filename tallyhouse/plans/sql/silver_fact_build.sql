-- uses: loaded_rows as source_rows, joined_rows
SELECT * FROM joined_rows
