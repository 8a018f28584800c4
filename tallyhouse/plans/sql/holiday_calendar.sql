-- uses: date_dim_upsert
SELECT date AS dt, isholiday FROM date_dim_upsert
