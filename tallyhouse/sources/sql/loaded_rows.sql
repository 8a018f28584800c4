-- The rows of the three raw tables, under the name of the file that each comes from.
SELECT 'department.csv' AS file_name, * FROM dept_sales
UNION ALL BY NAME SELECT 'fact.csv' AS file_name, * FROM store_economics
UNION ALL BY NAME SELECT 'stores.csv' AS file_name, * FROM store_master
