-- uses: yearly_totals
SELECT store_id, sales_year, row_number() OVER (store_year ORDER BY total_sales DESC, dept_id) AS dept_rank,
       dept_id, total_sales,
       CASE WHEN sum(total_sales) OVER store_year > 0 THEN total_sales / sum(total_sales) OVER store_year
       END AS sales_share
FROM yearly_totals
WINDOW store_year AS (PARTITION BY store_id, sales_year)
QUALIFY dept_rank <= 3
