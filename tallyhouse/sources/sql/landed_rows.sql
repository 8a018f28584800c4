-- One typed row per data line, with the columns of all three kinds of file.
-- uses: landed_fields
SELECT uploaded_at, folder, file_name, line_no,
       bool_or(fails) AS is_bad,
       max(number) FILTER (column_name = 'store_id')::BIGINT AS store_id,
       max(number) FILTER (column_name = 'dept_id')::BIGINT AS dept_id,
       max(day) AS dt,
       max(text) FILTER (column_name = 'store_type') AS store_type,
       max(number) FILTER (column_name = 'store_size')::BIGINT AS store_size,
       max(number) FILTER (column_name = 'weekly_sales')::DECIMAL(18, 2) AS weekly_sales,
       max(number) FILTER (column_name = 'temperature')::DECIMAL(10, 2) AS temperature,
       max(number) FILTER (column_name = 'fuel_price')::DECIMAL(10, 3) AS fuel_price,
       max(number) FILTER (column_name = 'markdown1')::DECIMAL(10, 2) AS markdown1,
       max(number) FILTER (column_name = 'markdown2')::DECIMAL(10, 2) AS markdown2,
       max(number) FILTER (column_name = 'markdown3')::DECIMAL(10, 2) AS markdown3,
       max(number) FILTER (column_name = 'markdown4')::DECIMAL(10, 2) AS markdown4,
       max(number) FILTER (column_name = 'markdown5')::DECIMAL(10, 2) AS markdown5,
       max(number) FILTER (column_name = 'cpi')::DECIMAL(12, 6) AS cpi,
       max(number) FILTER (column_name = 'unemployment')::DECIMAL(10, 3) AS unemployment,
       count(*) FILTER (column_name = 'isholiday' AND text = 'TRUE') > 0 AS isholiday
FROM landed_fields
GROUP BY ALL
