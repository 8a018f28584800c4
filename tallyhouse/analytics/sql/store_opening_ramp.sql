-- uses: current_amounts
WITH new_stores AS (
    SELECT store_id, min(dt) AS opened, date_trunc('quarter', opened)::DATE AS opening_quarter,
           count(*) OVER (PARTITION BY opening_quarter) AS cohort_stores
    FROM current_amounts
    GROUP BY store_id
    HAVING opened > (SELECT min(dt) FROM current_amounts) + 28
)
SELECT opening_quarter, (dt - opened) // 7 AS age_weeks, cohort_stores, count(DISTINCT store_id) AS store_count,
       sum(weekly_sales) AS total_sales, total_sales / store_count AS avg_store_sales
FROM current_amounts JOIN new_stores USING (store_id)
WHERE age_weeks <= 51
GROUP BY 1, 2, 3
