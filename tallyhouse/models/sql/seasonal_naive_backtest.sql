-- uses: current_amounts
WITH scored AS (
    SELECT dept_id, weekly_sales::DECIMAL(28, 2) AS actual, last_week, last_year
    FROM current_amounts
    JOIN (SELECT store_id, dept_id, dt + 7 AS dt, weekly_sales AS last_week FROM current_amounts)
        USING (store_id, dept_id, dt)
    JOIN (SELECT store_id, dept_id, dt + 364 AS dt, weekly_sales AS last_year FROM current_amounts)
        USING (store_id, dept_id, dt)
)
SELECT dept_id, count(*) AS scored_rows, avg(abs(last_week - actual)) AS last_week_mae,
       avg(abs(last_year - actual)) AS last_year_mae, avg(last_year - actual) AS last_year_bias,
       if(sum(abs(last_year - actual)) < sum(abs(last_week - actual)), 'last_year', 'last_week') AS better
FROM scored
GROUP BY ALL
