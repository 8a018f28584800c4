-- uses: current_sales
SELECT * FROM current_sales WHERE weekly_sales IS NOT NULL
