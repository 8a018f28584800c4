-- uses: current_sales
SELECT store_id, dept_id, dt, loaded_at AS last_seen_at, min(surrounded_at) AS missed_at, weekly_sales AS active_sales
FROM current_sales
JOIN (
    SELECT store_id, dept_id, dt + 7 AS dt, loaded_at AS surrounded_at FROM keyed_sales
    INTERSECT
    SELECT store_id, dept_id, dt - 7, loaded_at FROM keyed_sales
) USING (store_id, dept_id, dt)
WHERE surrounded_at > loaded_at
GROUP BY ALL
