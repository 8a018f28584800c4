-- uses: current_factors
WITH known AS (
    SELECT weeks.store_id, weeks.dt, factor, arg_max(value, earlier.dt) AS value, max(earlier.dt) AS known_at
    FROM (SELECT DISTINCT store_id, dt FROM dept_sales WHERE store_id IS NOT NULL AND dt IS NOT NULL) weeks
    LEFT JOIN current_factors earlier
        ON earlier.store_id = weeks.store_id AND earlier.dt BETWEEN weeks.dt - 91 AND weeks.dt
    GROUP BY ALL
)
SELECT store_id, dt, max(value) FILTER (factor = 'temperature')::DECIMAL(10, 2) AS temperature,
       max(value) FILTER (factor = 'fuel_price')::DECIMAL(10, 3) AS fuel_price,
       max(value) FILTER (factor = 'cpi')::DECIMAL(12, 6) AS cpi,
       max(value) FILTER (factor = 'unemployment')::DECIMAL(10, 3) AS unemployment,
       count(*) FILTER (known_at < dt) AS carried_count
FROM known
GROUP BY ALL
