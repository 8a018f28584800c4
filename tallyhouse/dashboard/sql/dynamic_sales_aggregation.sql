-- uses: current_amounts, current_stores, holiday_calendar
SELECT grouping(store_type, dept_id, sales_year, isholiday) AS rolled_up, store_type, dept_id, sales_year, isholiday,
       count(*) AS row_count, sum(weekly_sales) AS total_sales, avg(weekly_sales) AS avg_weekly_sales,
       count(DISTINCT store_id) AS store_count, count(DISTINCT dept_id) AS dept_count
FROM (SELECT *, year(dt) AS sales_year FROM current_amounts)
JOIN holiday_calendar USING (dt)
LEFT JOIN current_stores USING (store_id)
GROUP BY CUBE (store_type, dept_id, sales_year, isholiday)
HAVING count(*) > 0
