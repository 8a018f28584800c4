-- uses: landed_rows
SELECT store_id, dept_id, dt, weekly_sales, isholiday, uploaded_at
FROM landed_rows
WHERE file_name = 'department.csv' AND NOT is_bad
