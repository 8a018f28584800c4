-- uses: loaded_rows as source_rows, observed_facts
WITH compared AS (
    SELECT *, lag(checked) OVER in_order AS previous, lead(loaded_at) OVER in_order AS next_seen
    FROM observed_facts
    WINDOW in_order AS (PARTITION BY store_id, dept_id, date_id ORDER BY loaded_at)
)
SELECT loaded_at,
       count(*) FILTER (has_key AND previous IS NULL) AS new_keys,
       count(*) FILTER (has_key AND previous IS NOT NULL AND checked IS DISTINCT FROM previous) AS changed_keys,
       count(*) FILTER (has_key AND checked IS NOT DISTINCT FROM previous) AS unchanged_keys,
       (SELECT count(*) FROM compared earlier
        WHERE earlier.has_key AND earlier.loaded_at < this.loaded_at
          AND coalesce(earlier.next_seen > this.loaded_at, true)) AS absent_keys,
       count(*) FILTER (NOT has_key) AS null_key_rows
FROM compared this
GROUP BY loaded_at
