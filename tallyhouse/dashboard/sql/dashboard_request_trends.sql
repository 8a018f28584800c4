-- uses: requested_sales
SELECT request_id, dt AS sales_date, coalesce(sum(weekly_sales), 0) AS total_sales FROM requested_sales GROUP BY ALL
