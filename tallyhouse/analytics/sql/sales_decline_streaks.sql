-- uses: current_amounts
WITH RECURSIVE declines AS (
    SELECT store_id, dept_id, dt, sales_before, weekly_sales
    FROM current_amounts
    JOIN (SELECT store_id, dept_id, dt + 7 AS dt, weekly_sales AS sales_before FROM current_amounts)
        USING (store_id, dept_id, dt)
    WHERE weekly_sales < sales_before
), streaks AS (
    SELECT store_id, dept_id, dt AS first_dt, dt AS last_dt, 1 AS weeks, sales_before, weekly_sales AS sales_after
    FROM declines ANTI JOIN (SELECT store_id, dept_id, dt + 7 AS dt FROM declines) USING (store_id, dept_id, dt)
    UNION ALL
    SELECT s.store_id, s.dept_id, first_dt, dt, weeks + 1, s.sales_before, weekly_sales
    FROM streaks s JOIN declines d ON d.store_id = s.store_id AND d.dept_id = s.dept_id AND dt = last_dt + 7
)
SELECT * FROM streaks WHERE weeks >= 4 QUALIFY weeks = max(weeks) OVER (PARTITION BY store_id, dept_id, first_dt)
