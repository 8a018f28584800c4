-- Per non-null key, the greatest amount of its earliest load.
-- uses: keyed_sales
SELECT store_id, dept_id, dt, weekly_sales AS first_amount, loaded_at AS arrived_at FROM keyed_sales
QUALIFY row_number() OVER (PARTITION BY store_id, dept_id, dt ORDER BY loaded_at, weekly_sales DESC NULLS LAST) = 1
