-- The raw sales rows whose key has no null field.
SELECT * FROM dept_sales WHERE store_id IS NOT NULL AND dept_id IS NOT NULL AND dt IS NOT NULL
