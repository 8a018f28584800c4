-- uses: current_sales
SELECT dt AS sales_date, count(*) AS key_count, coalesce(sum(weekly_sales), 0) AS total_sales,
       avg(weekly_sales) AS avg_weekly_sales
FROM current_sales
GROUP BY ALL
