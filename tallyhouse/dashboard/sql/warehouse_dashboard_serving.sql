-- uses: requested_sales, dashboard_request_kpis
SELECT request_id, 'kpis' AS panel, NULL::DATE AS sales_date, * EXCLUDE (request_id) FROM dashboard_request_kpis
UNION ALL
SELECT request_id, 'trend', dt, count(*), coalesce(sum(weekly_sales), 0), avg(weekly_sales), count(DISTINCT store_id),
       count(DISTINCT dept_id)
FROM requested_sales
GROUP BY request_id, dt
