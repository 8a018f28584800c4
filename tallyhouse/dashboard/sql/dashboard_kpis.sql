-- uses: current_sales
SELECT coalesce(sum(weekly_sales), 0) AS total_sales, avg(weekly_sales) AS avg_weekly_sales,
       count(DISTINCT store_id) AS store_count, count(DISTINCT dept_id) AS dept_count,
       format('${:,}', round_even(total_sales, 0)::BIGINT) AS total_sales_text,
       coalesce(format('${:,}', round_even(avg_weekly_sales, 0)::BIGINT), '-') AS avg_sales_text
FROM current_sales
