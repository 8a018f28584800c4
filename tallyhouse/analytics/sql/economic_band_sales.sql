-- uses: current_amounts, current_factors
SELECT factor, (value - (value % width + width) % width)::DECIMAL(12, 2) AS band_start, count(*) AS row_count,
       sum(weekly_sales) AS total_sales, avg(weekly_sales) AS avg_weekly_sales, count(DISTINCT store_id) AS store_count
FROM current_amounts
JOIN current_factors USING (store_id, dt)
JOIN (VALUES ('temperature', 10), ('fuel_price', 0.25), ('cpi', 10), ('unemployment', 1)) bands(factor, width)
    USING (factor)
GROUP BY ALL
