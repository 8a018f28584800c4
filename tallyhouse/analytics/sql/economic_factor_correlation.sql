-- uses: latest_facts
WITH pairs AS (
    FROM latest_facts UNPIVOT INCLUDE NULLS (value FOR factor IN (temperature, fuel_price, cpi, unemployment))
    WHERE store_weekly_sales IS NOT NULL
    UNION ALL BY NAME
    SELECT unnest(['temperature', 'fuel_price', 'cpi', 'unemployment']) AS factor
)
SELECT dept_id, factor, count(value) AS pair_count,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT store_weekly_sales) FILTER (value IS NOT NULL) > 1
            THEN corr(store_weekly_sales, value) END AS correlation
FROM pairs
GROUP BY GROUPING SETS ((dept_id, factor), (factor))
HAVING dept_id IS NOT NULL OR grouping(dept_id) = 1
