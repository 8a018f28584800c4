-- What the latest load of each non-null key says about it.
-- uses: loaded_rows as source_rows, observed_facts
SELECT * EXCLUDE (loaded_at, has_key, checked) FROM observed_facts
WHERE has_key
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY store_id, dept_id, date_id)
