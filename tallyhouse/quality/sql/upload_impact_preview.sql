-- uses: landed_rows, current_sales
WITH uploads AS (
    SELECT uploaded_at,
           NOT bool_or(is_bad) AND uploaded_at > (SELECT coalesce(max(loaded_at), '-infinity') FROM dept_sales)
               AS upload_accepted
    FROM landed_rows GROUP BY uploaded_at
), sent AS (
    SELECT uploaded_at, upload_accepted, store_id, dept_id, dt, max(weekly_sales) AS amount
    FROM landed_rows JOIN uploads USING (uploaded_at)
    WHERE file_name = 'department.csv' AND NOT is_bad
      AND store_id IS NOT NULL AND dept_id IS NOT NULL AND dt IS NOT NULL
    GROUP BY ALL
), held AS (
    SELECT store_id, dept_id, dt, weekly_sales, TIMESTAMP '0001-01-01' AS since FROM current_sales
    UNION ALL
    SELECT store_id, dept_id, dt, amount, uploaded_at FROM sent WHERE upload_accepted
), compared AS (
    SELECT sent.*, CASE WHEN since IS NULL THEN 'new' WHEN amount IS DISTINCT FROM weekly_sales THEN 'changed'
                        ELSE 'unchanged' END AS effect,
           coalesce(amount, 0)::DECIMAL(28, 2) - coalesce(weekly_sales, 0) AS change
    FROM sent LEFT JOIN held
      ON sent.store_id = held.store_id AND sent.dept_id = held.dept_id AND sent.dt = held.dt AND since < uploaded_at
    QUALIFY row_number() OVER (PARTITION BY uploaded_at, sent.store_id, sent.dept_id, sent.dt ORDER BY since DESC) = 1
)
SELECT uploaded_at, upload_accepted, count(*) FILTER (effect = 'new') AS new_keys,
       count(*) FILTER (effect = 'changed') AS changed_keys,
       count(*) FILTER (effect = 'unchanged') AS unchanged_keys,
       coalesce(sum(change) FILTER (effect = 'new'), 0) AS added_sales,
       coalesce(sum(change) FILTER (effect <> 'new'), 0) AS net_change,
       max(abs(change)) FILTER (effect <> 'new') AS largest_change
FROM compared
GROUP BY ALL
