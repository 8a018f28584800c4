-- uses: dashboard_dataset
SELECT year(sales_date) AS sales_year, store_type, count(DISTINCT store_id) AS store_count,
       coalesce(sum(store_weekly_sales), 0) AS total_sales, avg(store_weekly_sales) AS avg_weekly_sales,
       format('${:,}', round_even(total_sales, 0)::BIGINT) AS total_sales_text,
       coalesce(format('{:,.2f}', round_even(avg_weekly_sales, 2)), '-') AS avg_sales_text
FROM dashboard_dataset
GROUP BY sales_year, store_type
