SELECT loaded_at, dt,
       count(*) FILTER (is_sales AND isholiday) AS sales_true,
       count(*) FILTER (is_sales AND NOT isholiday) AS sales_false,
       count(*) FILTER (NOT is_sales AND isholiday) AS economics_true,
       count(*) FILTER (NOT is_sales AND NOT isholiday) AS economics_false,
       sales_true > 0 AND sales_true < sales_false AS minority_holiday
FROM (SELECT true AS is_sales, * FROM dept_sales UNION ALL BY NAME SELECT false AS is_sales, * FROM store_economics)
WHERE dt IS NOT NULL
GROUP BY loaded_at, dt
HAVING count(DISTINCT isholiday) = 2
