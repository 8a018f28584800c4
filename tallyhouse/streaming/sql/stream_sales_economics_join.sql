SELECT store_id, dept_id, dt, loaded_at, weekly_sales, sales.isholiday, fuel_price, temperature, unemployment, cpi,
       COLUMNS('markdown'), economics.isholiday IS NOT NULL AS matched
FROM (SELECT DISTINCT * FROM dept_sales) sales
LEFT JOIN (SELECT DISTINCT * FROM store_economics) economics USING (store_id, dt, loaded_at)
