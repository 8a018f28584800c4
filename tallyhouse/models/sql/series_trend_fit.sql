-- uses: current_amounts
SELECT store_id, dept_id, count(*) AS week_count, min(dt) AS first_dt,
       CASE WHEN week_count > 1 THEN regr_slope(weekly_sales, x) END AS slope_per_week,
       CASE WHEN week_count > 1 THEN regr_intercept(weekly_sales, x) END AS intercept,
       CASE WHEN count(DISTINCT weekly_sales) > 1 THEN corr(weekly_sales, x) ^ 2 END AS r_squared
FROM (SELECT *, (dt - min(dt) OVER (PARTITION BY store_id, dept_id)) / 7 AS x FROM current_amounts)
GROUP BY store_id, dept_id
