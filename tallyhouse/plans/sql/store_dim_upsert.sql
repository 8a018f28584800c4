WITH pairs AS (
    SELECT store_id, dept_id, min(loaded_at) AS insert_date, max(loaded_at) AS update_date
    FROM dept_sales WHERE store_id IS NOT NULL AND dept_id IS NOT NULL GROUP BY ALL
)
SELECT pairs.store_id, dept_id, max(store_type) AS store_type, max(store_size) AS store_size, insert_date, update_date
FROM pairs LEFT JOIN store_master ON store_master.store_id = pairs.store_id AND loaded_at = update_date
GROUP BY ALL
