-- uses: current_amounts, holiday_calendar
SELECT dept_id, count(*) FILTER (isholiday) AS holiday_rows, count(*) FILTER (NOT isholiday) AS regular_rows,
       coalesce(sum(weekly_sales) FILTER (isholiday), 0) AS holiday_sales,
       coalesce(sum(weekly_sales) FILTER (NOT isholiday), 0) AS regular_sales,
       avg(weekly_sales) FILTER (isholiday) AS holiday_avg, avg(weekly_sales) FILTER (NOT isholiday) AS regular_avg,
       holiday_avg / nullif(regular_avg, 0) AS lift
FROM current_amounts JOIN holiday_calendar USING (dt)
GROUP BY ROLLUP (dept_id)
