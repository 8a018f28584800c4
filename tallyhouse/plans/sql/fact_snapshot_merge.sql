-- uses: loaded_rows as source_rows, fact_versions
SELECT * EXCLUDE (has_key) FROM fact_versions
