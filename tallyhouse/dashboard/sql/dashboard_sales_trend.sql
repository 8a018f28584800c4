-- uses: current_sales
SELECT dt AS sales_date, coalesce(sum(weekly_sales), 0) AS total_sales FROM current_sales GROUP BY ALL ORDER BY dt
