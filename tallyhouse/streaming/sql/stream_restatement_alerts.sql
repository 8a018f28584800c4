-- uses: keyed_sales
WITH reports AS (
    SELECT store_id, dept_id, dt, loaded_at, lag(max(weekly_sales)) OVER in_order AS old_sales,
           max(weekly_sales) AS new_sales
    FROM keyed_sales
    GROUP BY store_id, dept_id, dt, loaded_at
    WINDOW in_order AS (PARTITION BY store_id, dept_id, dt ORDER BY loaded_at)
    QUALIFY row_number() OVER in_order > 1
)
SELECT *, CASE WHEN old_sales IS NULL THEN 'filled' WHEN new_sales IS NULL THEN 'cleared'
               WHEN new_sales > old_sales THEN 'raised' ELSE 'lowered' END AS kind
FROM reports
WHERE (old_sales IS NULL) <> (new_sales IS NULL) OR 10 * abs(new_sales::DECIMAL(28, 2) - old_sales) > abs(old_sales)
