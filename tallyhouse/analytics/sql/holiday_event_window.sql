-- uses: current_amounts, holiday_calendar
SELECT holiday_date, week_offset, count(*) AS series_count, sum(week.weekly_sales) AS total_sales,
       sum(baseline.weekly_sales) AS baseline_sales,
       CASE WHEN baseline_sales > 0 THEN total_sales / baseline_sales END AS sales_index
FROM (SELECT dt AS holiday_date, unnest([-2, -1, 0, 1, 2]) AS week_offset FROM holiday_calendar WHERE isholiday)
JOIN current_amounts week ON week.dt = holiday_date + 7 * week_offset
JOIN current_amounts baseline
  ON baseline.dt = holiday_date - 21 AND baseline.store_id = week.store_id AND baseline.dept_id = week.dept_id
GROUP BY holiday_date, week_offset
