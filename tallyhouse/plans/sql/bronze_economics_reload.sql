-- uses: reloaded_rows
SELECT store_id, dt, temperature, fuel_price, COLUMNS('markdown'), cpi, unemployment, isholiday
FROM reloaded_rows
WHERE file_name = 'fact.csv'
