-- Every version that the loads in source_rows give.
-- uses: observed_facts
WITH starts AS (
    SELECT * FROM observed_facts
    QUALIFY NOT has_key
         OR checked IS DISTINCT FROM lag(checked) OVER (PARTITION BY store_id, dept_id, date_id ORDER BY loaded_at)
)
SELECT * EXCLUDE (loaded_at, checked), loaded_at AS valid_from,
       CASE WHEN has_key THEN lead(loaded_at) OVER (PARTITION BY store_id, dept_id, date_id ORDER BY loaded_at)
       END AS valid_to
FROM starts
