-- uses: accepted_rows as source_rows, observed_facts
WITH facts AS (
    SELECT store_id, dept_id, date_id, store_weekly_sales FROM observed_facts
    WHERE has_key QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY store_id, dept_id, date_id)
), dates AS (
    SELECT date_id, last(isholiday ORDER BY loaded_at, isholiday) AS isholiday FROM observed_facts GROUP BY ALL
), pairs AS (
    SELECT store_id, dept_id, last(store_type ORDER BY loaded_at) AS store_type FROM observed_facts GROUP BY ALL
)
SELECT make_date(date_id // 10000, date_id // 100 % 100, date_id % 100) AS sales_date, store_type, isholiday,
       coalesce(sum(store_weekly_sales), 0) AS total_sales, avg(store_weekly_sales) AS avg_weekly_sales,
       count(DISTINCT store_id) AS store_count, count(DISTINCT dept_id) AS dept_count
FROM facts JOIN dates USING (date_id) JOIN pairs USING (store_id, dept_id)
GROUP BY ALL
