-- uses: year_over_year_sales, current_stores
SELECT *, CASE WHEN prior_sales > 0 THEN (total_sales - prior_sales) / prior_sales END AS growth
FROM (
    SELECT date_trunc('month', dt)::DATE AS sales_month, store_type, count(DISTINCT store_id) AS store_count,
           sum(total_sales) AS total_sales, sum(prior_year_sales) AS prior_sales
    FROM year_over_year_sales LEFT JOIN current_stores USING (store_id)
    WHERE prior_year_sales IS NOT NULL
    GROUP BY ALL
)
