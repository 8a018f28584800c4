-- uses: first_sales
SELECT store_id, arrived_at, count(*) AS late_keys, coalesce(sum(first_amount), 0) AS late_sales, min(dt) AS oldest_dt,
       max(arrived_at::DATE - due_at::DATE) AS max_days_late
FROM (SELECT *, min(arrived_at) OVER (PARTITION BY dt) AS due_at FROM first_sales)
WHERE arrived_at > due_at
GROUP BY ALL
