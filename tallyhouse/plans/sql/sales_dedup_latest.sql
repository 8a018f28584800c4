-- uses: keyed_sales
SELECT *, count(*) OVER (PARTITION BY store_id, dept_id, dt) - 1 AS rows_removed
FROM keyed_sales
QUALIFY row_number() OVER (
    PARTITION BY store_id, dept_id, dt ORDER BY loaded_at DESC, weekly_sales DESC NULLS LAST, isholiday DESC
) = 1
