-- uses: loaded_rows as source_rows, keyed_versions
WITH loads AS (
    SELECT DISTINCT loaded_at AS as_of FROM dept_sales
), dates AS (
    SELECT as_of, strftime(dt, '%Y%m%d')::BIGINT AS date_id, arg_max(isholiday, (loaded_at, isholiday)) AS isholiday
    FROM loads JOIN dept_sales ON loaded_at <= as_of
    GROUP BY ALL
), pairs AS (
    SELECT as_of, store_id, dept_id, max(loaded_at) AS loaded_at FROM loads JOIN dept_sales ON loaded_at <= as_of
    GROUP BY ALL
), stores AS (
    SELECT as_of, store_id, dept_id, max(store_type) AS store_type, max(store_size) AS listed_size
    FROM pairs LEFT JOIN store_master USING (store_id, loaded_at)
    GROUP BY ALL
), seen AS (
    SELECT *, coalesce(valid_to > as_of, true) AS is_active FROM loads JOIN keyed_versions ON valid_from <= as_of
)
SELECT as_of AS loaded_at, store_type, isholiday, count(*) AS versions, count(*) FILTER (is_active) AS active_versions,
       coalesce(sum(store_weekly_sales) FILTER (is_active), 0) AS total_sales,
       count(DISTINCT store_id) FILTER (is_active) AS store_count, avg(listed_size) FILTER (is_active) AS avg_store_size
FROM seen JOIN dates USING (as_of, date_id) JOIN stores USING (as_of, store_id, dept_id)
GROUP BY ALL
