-- uses: loaded_rows as source_rows, published_versions
SELECT * FROM published_versions
