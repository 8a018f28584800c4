-- uses: reloaded_rows
SELECT store_id, store_type, store_size FROM reloaded_rows WHERE file_name = 'stores.csv'
