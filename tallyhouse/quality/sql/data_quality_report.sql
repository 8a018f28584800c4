-- uses: loaded_rows
WITH sales AS (
    SELECT loaded_at, store_id IS NULL OR dept_id IS NULL OR dt IS NULL AS sales_null_key,
           NOT sales_null_key AND row_number() OVER (PARTITION BY loaded_at, store_id, dept_id, dt) > 1
               AS sales_duplicate_key,
           weekly_sales IS NULL AS sales_null_amount, coalesce(weekly_sales < 0, false) AS sales_negative_amount,
           store_id IS NOT NULL AND NOT EXISTS (
               FROM store_master m WHERE m.store_id = s.store_id AND m.loaded_at = s.loaded_at
           ) AS sales_unknown_store,
           store_id IS NOT NULL AND dt IS NOT NULL AND NOT EXISTS (
               FROM store_economics e WHERE e.store_id = s.store_id AND e.dt = s.dt AND e.loaded_at = s.loaded_at
           ) AS sales_missing_economics
    FROM dept_sales s
), economics AS (
    SELECT loaded_at, store_id IS NULL OR dt IS NULL AS economics_null_key,
           NOT economics_null_key AND row_number() OVER (PARTITION BY loaded_at, store_id, dt) > 1
               AS economics_duplicate_key
    FROM store_economics
), stores AS (
    SELECT loaded_at, store_id IS NULL AS stores_null_key,
           NOT stores_null_key AND row_number() OVER (PARTITION BY loaded_at, store_id) > 1 AS stores_duplicate_key,
           coalesce(store_size < 1, true) AS stores_bad_size
    FROM store_master
)
SELECT loaded_at, rule_name, count(broken) AS checked_rows, count(*) FILTER (broken) AS violations,
       count(*) FILTER (broken) = 0 AS passed
FROM (FROM sales UNION ALL BY NAME FROM economics UNION ALL BY NAME FROM stores)
UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE (loaded_at))))
GROUP BY ALL
