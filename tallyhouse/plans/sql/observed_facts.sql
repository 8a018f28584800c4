-- Per load in source_rows, one joined row per non-null key, and one per sales row with a null key field.
WITH sales AS (
    SELECT store_id, dept_id, dt, loaded_at, weekly_sales, isholiday,
           store_id IS NOT NULL AND dept_id IS NOT NULL AND dt IS NOT NULL AS has_key
    FROM source_rows WHERE file_name = 'department.csv'
), collapsed AS (
    SELECT store_id, dept_id, dt, loaded_at, max(weekly_sales) AS weekly_sales, max(isholiday) AS isholiday, has_key
    FROM sales WHERE has_key GROUP BY ALL
    UNION ALL
    SELECT * FROM sales WHERE NOT has_key
), economics AS (
    SELECT store_id, dt, loaded_at, max(COLUMNS('temperature|fuel_price|markdown|cpi|unemployment'))
    FROM source_rows WHERE file_name = 'fact.csv' GROUP BY ALL
), stores AS (
    SELECT store_id, loaded_at, max(store_type) AS store_type, max(store_size) AS store_size
    FROM source_rows WHERE file_name = 'stores.csv' GROUP BY ALL
)
SELECT store_id, dept_id, strftime(dt, '%Y%m%d')::BIGINT AS date_id, store_size, store_type,
       weekly_sales AS store_weekly_sales, fuel_price, temperature, unemployment, cpi, COLUMNS('markdown'),
       isholiday, loaded_at, has_key,
       [store_size, weekly_sales, fuel_price, temperature, unemployment, cpi,
        markdown1, markdown2, markdown3, markdown4, markdown5] AS checked
FROM collapsed
LEFT JOIN economics USING (store_id, dt, loaded_at)
LEFT JOIN stores USING (store_id, loaded_at)
