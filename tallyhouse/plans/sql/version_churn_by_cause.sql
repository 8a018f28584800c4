-- uses: fact_change_log
WITH replaced AS (
    SELECT store_id, changed_at,
           concat_ws('+', max('sales') FILTER (column_name = 'store_weekly_sales'),
                          max('economics') FILTER (column_name NOT IN ('store_weekly_sales', 'store_size')),
                          max('stores') FILTER (column_name = 'store_size')) AS cause
    FROM fact_change_log
    GROUP BY store_id, dept_id, date_id, changed_at
)
SELECT changed_at, cause, count(*) AS replaced_versions, count(DISTINCT store_id) AS store_count
FROM replaced
GROUP BY ALL
