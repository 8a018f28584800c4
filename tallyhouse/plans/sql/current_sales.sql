-- Per non-null key, the greatest amount of its latest load, possibly null.
-- uses: keyed_sales
SELECT store_id, dept_id, dt, weekly_sales, loaded_at FROM keyed_sales
QUALIFY row_number() OVER (PARTITION BY store_id, dept_id, dt ORDER BY loaded_at DESC, weekly_sales DESC NULLS LAST) = 1
