-- uses: reloaded_rows
SELECT store_id, dept_id, dt, weekly_sales, isholiday FROM reloaded_rows WHERE file_name = 'department.csv'
