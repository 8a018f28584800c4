SELECT store_id, max(store_type) AS store_type, max(store_size) AS store_size
FROM (SELECT * FROM store_master QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY store_id))
GROUP BY ALL
