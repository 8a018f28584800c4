-- uses: landed_rows
WITH reports AS (
    SELECT store_id, dept_id, dt, uploaded_at, max(weekly_sales) AS amount
    FROM landed_rows
    WHERE file_name = 'department.csv' AND NOT is_bad
      AND store_id IS NOT NULL AND dept_id IS NOT NULL AND dt IS NOT NULL
    GROUP BY ALL
), sent AS (
    SELECT * FROM reports QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY store_id, dept_id, dt)
), loaded AS (
    SELECT * FROM reports
    WHERE uploaded_at NOT IN (SELECT uploaded_at FROM landed_rows WHERE is_bad)
    QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY store_id, dept_id, dt)
)
SELECT sent.uploaded_at, store_id, count(*) - count(loaded.uploaded_at) AS missing_keys,
       count(loaded.uploaded_at) AS outdated_keys,
       sum(coalesce(sent.amount, 0)) - sum(coalesce(loaded.amount, 0)) AS sales_change
FROM sent LEFT JOIN loaded USING (store_id, dept_id, dt)
WHERE loaded.uploaded_at IS NULL OR sent.amount IS DISTINCT FROM loaded.amount
GROUP BY ALL
