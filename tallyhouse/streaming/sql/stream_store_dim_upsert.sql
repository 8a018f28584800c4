-- uses: store_dim_upsert
SELECT * FROM store_dim_upsert
