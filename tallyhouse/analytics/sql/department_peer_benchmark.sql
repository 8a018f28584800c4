-- uses: yearly_totals, current_stores
SELECT store_id, dept_id, sales_year, store_type, total_sales, count(*) OVER peers AS peer_count,
       median(total_sales::DOUBLE) OVER peers AS peer_median,
       (rank() OVER (peers ORDER BY total_sales) - 1) / nullif(peer_count - 1, 0) AS peer_percentile
FROM yearly_totals LEFT JOIN current_stores USING (store_id)
WINDOW peers AS (PARTITION BY dept_id, sales_year, store_type)
