-- uses: loaded_rows as source_rows, keyed_versions
SELECT * FROM keyed_versions
