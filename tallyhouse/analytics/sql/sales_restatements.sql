-- uses: first_sales, current_sales
SELECT store_id, date_trunc('month', dt)::DATE AS sales_month, count(*) AS key_count,
       count(*) FILTER (first_amount IS DISTINCT FROM weekly_sales) AS restated_keys,
       coalesce(sum(first_amount), 0) AS first_sales, coalesce(sum(weekly_sales), 0) AS current_sales,
       coalesce(sum(weekly_sales), 0) - coalesce(sum(first_amount), 0) AS net_change,
       sum(abs(coalesce(weekly_sales, 0)::DECIMAL(28, 2) - coalesce(first_amount, 0))) AS gross_change
FROM first_sales JOIN current_sales USING (store_id, dept_id, dt)
GROUP BY ALL
