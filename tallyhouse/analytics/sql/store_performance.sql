-- uses: current_amounts, current_stores
SELECT store_id, store_type, store_size, sum(weekly_sales) AS total_sales, avg(weekly_sales) AS avg_weekly_sales,
       count(DISTINCT dept_id) AS dept_count, count(DISTINCT dt) AS week_count,
       CASE WHEN store_size > 0 THEN total_sales / store_size END AS sales_per_size,
       rank() OVER (ORDER BY total_sales DESC) AS chain_rank,
       rank() OVER (PARTITION BY store_type ORDER BY total_sales DESC) AS type_rank
FROM current_amounts LEFT JOIN current_stores USING (store_id)
GROUP BY store_id, store_type, store_size
