-- uses: current_amounts
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, dept_id ORDER BY dt) AS step FROM current_amounts
), states AS (
    SELECT store_id, dept_id, step, dt, weekly_sales::DOUBLE AS level, 0::DOUBLE AS trend FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.store_id, n.dept_id, n.step, n.dt, 0.3 * weekly_sales::DOUBLE + 0.7 * (level + trend) AS new_level,
           0.1 * (new_level - level) + 0.9 * trend
    FROM states s JOIN numbered n ON n.store_id = s.store_id AND n.dept_id = s.dept_id AND n.step = s.step + 1
)
SELECT store_id, dept_id, step AS week_count, dt AS last_dt, level AS final_level, trend AS final_trend,
       level + 4 * trend AS forecast_4_weeks
FROM states
QUALIFY step = max(step) OVER (PARTITION BY store_id, dept_id)
