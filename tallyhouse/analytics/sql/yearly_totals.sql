-- uses: current_amounts
SELECT store_id, dept_id, year(dt) AS sales_year, sum(weekly_sales) AS total_sales FROM current_amounts GROUP BY ALL
