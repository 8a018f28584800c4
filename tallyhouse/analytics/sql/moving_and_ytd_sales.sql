-- uses: current_amounts
SELECT store_id, dept_id, dt, weekly_sales,
       avg(weekly_sales) OVER (series RANGE INTERVAL 27 DAYS PRECEDING) AS avg_4_weeks,
       avg(weekly_sales) OVER (series RANGE INTERVAL 90 DAYS PRECEDING) AS avg_13_weeks,
       sum(weekly_sales) OVER (PARTITION BY store_id, dept_id, year(dt) ORDER BY dt) AS ytd_sales
FROM current_amounts
WINDOW series AS (PARTITION BY store_id, dept_id ORDER BY dt)
