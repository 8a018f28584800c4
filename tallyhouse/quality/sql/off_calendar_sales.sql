-- uses: current_sales
WITH strays AS (
    SELECT *, dt + [-3, 3, 2, 1, 0, -1, -2][isodow(dt)] AS week_end FROM current_sales WHERE dayname(dt) <> 'Friday'
)
SELECT store_id, dept_id, strays.dt, strays.weekly_sales, week_end, regular.weekly_sales AS week_end_sales,
       regular.dt IS NOT NULL AS is_doubled
FROM strays LEFT JOIN (SELECT *, dt AS week_end FROM current_sales) regular USING (store_id, dept_id, week_end)
