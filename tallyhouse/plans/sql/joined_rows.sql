-- The joined fact of every load in source_rows.
SELECT s.store_id, s.dept_id, strftime(s.dt, '%Y%m%d')::BIGINT AS date_id, m.store_size, m.store_type,
       s.weekly_sales AS store_weekly_sales, e.fuel_price, e.temperature, e.unemployment, e.cpi,
       e.markdown1, e.markdown2, e.markdown3, e.markdown4, e.markdown5, s.isholiday,
       'EST' AS time_zone, 'RETAIL' AS source_sys_name, 'STANDARD' AS instnc_st_nm,
       'run-' || translate(s.loaded_at::VARCHAR, ' :-', 'T') AS process_id, 'TRANSFORM_FACT_LOAD' AS process_name,
       s.loaded_at AS insert_dts, s.loaded_at AS update_dts
FROM (FROM source_rows WHERE file_name = 'department.csv') s
LEFT JOIN (FROM source_rows WHERE file_name = 'fact.csv') e USING (store_id, dt, loaded_at)
LEFT JOIN (FROM source_rows WHERE file_name = 'stores.csv') m USING (store_id, loaded_at)
