-- uses: current_amounts
WITH deviations AS (
    SELECT store_id, dept_id, dt,
           (weekly_sales * count(*) OVER series - sum(weekly_sales) OVER series) / count(*) OVER series AS deviation
    FROM current_amounts
    WINDOW series AS (PARTITION BY store_id, dept_id)
    QUALIFY count(DISTINCT store_id) OVER (PARTITION BY dept_id) >= 2
)
SELECT a.dept_id AS dept_a, b.dept_id AS dept_b, count(*) AS pair_count, count(DISTINCT store_id) AS store_count,
       CASE WHEN count(DISTINCT a.deviation) > 1 AND count(DISTINCT b.deviation) > 1
            THEN corr(a.deviation, b.deviation) END AS correlation
FROM deviations a JOIN deviations b USING (store_id, dt)
WHERE a.dept_id < b.dept_id
GROUP BY ALL
HAVING pair_count >= 26
