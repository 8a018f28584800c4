-- uses: loaded_rows
WITH stores AS (
    SELECT loaded_at, store_id, bool_or(file_name = 'stores.csv') AS listed,
           max(dt) FILTER (file_name = 'department.csv' AND dt <= loaded_at) AS last_sales_dt,
           max(dt) FILTER (file_name = 'fact.csv') AS last_economics_dt
    FROM loaded_rows WHERE store_id IS NOT NULL GROUP BY ALL
), dated AS (
    SELECT *, max(last_sales_dt) OVER (PARTITION BY loaded_at) AS newest_dt FROM stores
), due AS (
    SELECT *, newest_dt IS NULL OR coalesce((
               SELECT bool_or(greatest(opened_on, newest_dt - 6) <= least(closed_on, newest_dt))
               FROM store_periods WHERE store_periods.store_id = dated.store_id
           ), true) AS is_due
    FROM dated
), checked AS (
    SELECT *, NOT listed AS unlisted, is_due AND last_sales_dt IS NULL AS no_sales,
           is_due AND last_sales_dt + 7 <= newest_dt AS sales_behind,
           coalesce(last_economics_dt + 7, last_sales_dt) <= last_sales_dt AS economics_behind
    FROM due
)
SELECT loaded_at, store_id, problem, last_sales_dt, last_economics_dt
FROM checked UNPIVOT (applies FOR problem IN (unlisted, no_sales, sales_behind, economics_behind))
WHERE applies
