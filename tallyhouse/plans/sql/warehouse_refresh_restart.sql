-- uses: accepted_rows as source_rows, fact_versions
WITH uploads AS (
    SELECT DISTINCT uploaded_at, uploaded_at NOT IN (SELECT uploaded_at FROM landed_rows WHERE is_bad) AS accepted
    FROM landing_lines
), runs AS (
    SELECT uploaded_at AS run_time, accepted, max(uploaded_at) FILTER (accepted) OVER (ORDER BY uploaded_at) AS applied
    FROM uploads
), sales AS (
    SELECT * FROM source_rows WHERE file_name = 'department.csv'
), open_versions AS (
    SELECT * FROM runs JOIN fact_versions ON valid_from <= run_time AND coalesce(valid_to > run_time, true)
)
SELECT run_time AS uploaded_at, CASE WHEN accepted THEN 'applied' ELSE 'refused' END AS status,
       (SELECT count(*) FROM source_rows WHERE loaded_at = applied AND file_name = 'stores.csv') AS raw_store_rows,
       (SELECT count(*) FROM sales WHERE loaded_at = applied) AS raw_sales_rows,
       (SELECT count(*) FROM source_rows WHERE loaded_at = applied AND file_name = 'fact.csv') AS raw_economics_rows,
       (SELECT count(DISTINCT dt) FROM sales WHERE loaded_at <= run_time) AS date_dim_rows,
       (SELECT count(DISTINCT (store_id, dept_id)) FROM sales
        WHERE loaded_at <= run_time AND store_id IS NOT NULL AND dept_id IS NOT NULL) AS store_dim_rows,
       (SELECT count(*) FROM fact_versions WHERE valid_from <= run_time) AS versions,
       (SELECT count(*) FROM open_versions v WHERE v.run_time = runs.run_time) AS open_versions,
       (SELECT coalesce(sum(store_weekly_sales), 0) FROM open_versions v WHERE v.run_time = runs.run_time) AS open_sales
FROM runs
