-- uses: loaded_rows as source_rows, keyed_versions
SELECT CASE WHEN valid_to <= TIMESTAMP '2023-12-01' THEN 'archive' ELSE 'live' END AS tier,
       date_id // 10000 AS sales_year, count(*) AS versions, count(*) FILTER (valid_to IS NULL) AS open_versions,
       count(DISTINCT (store_id, dept_id, date_id)) AS key_count, coalesce(sum(store_weekly_sales), 0) AS total_sales
FROM keyed_versions
GROUP BY ALL
