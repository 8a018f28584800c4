-- uses: current_amounts
SELECT store_id, dt, sum(weekly_sales) AS total_sales FROM current_amounts GROUP BY ALL
