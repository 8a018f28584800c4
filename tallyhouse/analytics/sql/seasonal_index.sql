-- uses: current_amounts
SELECT dept_id, weekofyear(dt) AS week_of_year, count(*) AS row_count, avg(weekly_sales / mean) AS seasonal_index
FROM current_amounts
JOIN (
    SELECT store_id, dept_id, avg(weekly_sales) AS mean FROM current_amounts GROUP BY ALL HAVING count(*) >= 52
) USING (store_id, dept_id)
WHERE mean > 0
GROUP BY ALL
