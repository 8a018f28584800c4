-- uses: current_amounts
WITH ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(total_sales) OVER best_first AS running,
           sum(total_sales) OVER () AS overall
    FROM (SELECT store_id, dept_id, sum(weekly_sales) AS total_sales FROM current_amounts GROUP BY ALL)
    WHERE total_sales > 0
    WINDOW best_first AS (ORDER BY total_sales DESC, store_id, dept_id)
)
SELECT store_id, dept_id, total_sales, sales_rank, running / overall AS cumulative_share,
       CASE WHEN running - total_sales < 0.80 * overall THEN 'A'
            WHEN running - total_sales < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
