WITH listings AS (
    SELECT store_id, loaded_at, {'store_type': max(store_type), 'store_size': max(store_size)} AS state
    FROM store_master WHERE store_id IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT *
    FROM (SELECT DISTINCT store_id, unnest((SELECT list(DISTINCT loaded_at) FROM store_master)) AS loaded_at
          FROM listings)
    LEFT JOIN listings USING (store_id, loaded_at)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY store_id ORDER BY loaded_at)
)
SELECT store_id, loaded_at AS valid_from, lead(loaded_at) OVER in_order AS valid_to, state.store_type, state.store_size,
       CASE lead(state IS NULL) OVER in_order WHEN true THEN 'removed' WHEN false THEN 'changed' END AS end_reason
FROM changes
WINDOW in_order AS (PARTITION BY store_id ORDER BY loaded_at)
QUALIFY state IS NOT NULL
