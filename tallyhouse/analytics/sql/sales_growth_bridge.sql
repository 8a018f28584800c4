-- uses: yearly_totals
SELECT store_id, sales_year, coalesce(sum(earlier), 0) AS prior_sales,
       coalesce(sum(later) FILTER (earlier IS NULL), 0) AS new_depts,
       coalesce(-sum(earlier) FILTER (later IS NULL), 0) AS dropped_depts,
       coalesce(sum(later - earlier) FILTER (later > earlier), 0) AS growing_depts,
       coalesce(sum(later - earlier) FILTER (later < earlier), 0) AS shrinking_depts,
       coalesce(sum(later), 0) AS total_sales
FROM (SELECT store_id, dept_id, sales_year, total_sales AS later FROM yearly_totals)
FULL JOIN (SELECT store_id, dept_id, sales_year + 1 AS sales_year, total_sales AS earlier FROM yearly_totals)
    USING (store_id, dept_id, sales_year)
WHERE sales_year IN (SELECT sales_year FROM yearly_totals INTERSECT SELECT sales_year + 1 FROM yearly_totals)
GROUP BY ALL
