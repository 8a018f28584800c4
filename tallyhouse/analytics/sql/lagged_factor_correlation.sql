-- uses: store_weeks, current_factors
SELECT weeks.store_id, factor, lag_weeks, count(*) AS pair_count,
       CASE WHEN count(DISTINCT total_sales) > 1 AND count(DISTINCT value) > 1 THEN corr(total_sales, value)
       END AS correlation
FROM (SELECT *, unnest([0, 1, 2, 4, 8, 13]) AS lag_weeks FROM store_weeks) weeks
JOIN current_factors earlier ON earlier.store_id = weeks.store_id AND earlier.dt = weeks.dt - 7 * lag_weeks
GROUP BY ALL
HAVING pair_count >= 13
