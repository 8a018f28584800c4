-- One row per store, date and factor that has a value.
-- uses: current_economics
SELECT store_id, dt, factor, value
FROM current_economics UNPIVOT (value FOR factor IN (temperature, fuel_price, cpi, unemployment))
