-- uses: current_amounts, current_economics, holiday_calendar
WITH weeks AS (
    SELECT dept_id, isholiday, weekly_sales, unnest([1, 2, 3, 4, 5]) AS markdown_no,
           unnest([markdown1, markdown2, markdown3, markdown4, markdown5]) > 0 AS promoted
    FROM current_amounts JOIN current_economics USING (store_id, dt) JOIN holiday_calendar USING (dt)
)
SELECT dept_id, isholiday, markdown_no,
       count(*) FILTER (promoted) AS promoted_rows, count(*) FILTER (promoted IS NOT TRUE) AS plain_rows,
       avg(weekly_sales) FILTER (promoted) AS promoted_avg,
       avg(weekly_sales) FILTER (promoted IS NOT TRUE) AS plain_avg,
       promoted_avg / nullif(plain_avg, 0) AS lift
FROM weeks
GROUP BY dept_id, isholiday, markdown_no
