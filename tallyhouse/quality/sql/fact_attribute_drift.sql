-- uses: fact_snapshot_merge, date_dim_upsert, store_dim_upsert
WITH compared AS (
    SELECT store_id, store_weekly_sales, facts.store_type IS DISTINCT FROM stores.store_type AS stale_type,
           facts.isholiday <> dates.isholiday AS stale_holiday
    FROM fact_snapshot_merge facts
    JOIN date_dim_upsert dates USING (date_id)
    JOIN store_dim_upsert stores USING (store_id, dept_id)
    WHERE valid_to IS NULL
)
SELECT store_id, count(*) AS open_versions, count(*) FILTER (stale_type) AS stale_store_types,
       count(*) FILTER (stale_holiday) AS stale_holiday_flags,
       coalesce(sum(store_weekly_sales) FILTER (stale_type OR stale_holiday), 0) AS stale_sales
FROM compared
GROUP BY store_id
HAVING bool_or(stale_type OR stale_holiday)
