-- uses: current_amounts
SELECT store_id, dept_id, dt AS last_before, lead(dt) OVER (PARTITION BY store_id, dept_id ORDER BY dt) AS first_after,
       (first_after - last_before) // 7 - 1 AS missing_weeks
FROM current_amounts
QUALIFY first_after - last_before >= 14
