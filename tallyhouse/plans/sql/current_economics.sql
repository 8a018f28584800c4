SELECT store_id, dt, max(COLUMNS('temperature|fuel_price|markdown|cpi|unemployment'))
FROM (SELECT * FROM store_economics QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY store_id, dt))
WHERE store_id IS NOT NULL AND dt IS NOT NULL
GROUP BY ALL
