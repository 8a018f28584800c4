-- uses: sales_by_load
SELECT as_of, sales_month, count(*) AS key_count, coalesce(sum(weekly_sales), 0) AS total_sales,
       avg(weekly_sales) AS avg_weekly_sales, count(DISTINCT store_id) AS store_count,
       count(DISTINCT dept_id) AS dept_count
FROM sales_by_load
GROUP BY ALL
