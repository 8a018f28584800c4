-- uses: requested_sales
SELECT request_id, count(dt) AS row_count, coalesce(sum(weekly_sales), 0) AS total_sales,
       avg(weekly_sales) AS avg_weekly_sales, count(DISTINCT store_id) AS store_count,
       count(DISTINCT dept_id) AS dept_count
FROM dashboard_requests LEFT JOIN requested_sales USING (request_id)
GROUP BY ALL
