WITH pairs AS (SELECT * FROM dept_sales WHERE store_id IS NOT NULL AND dept_id IS NOT NULL)
SELECT filter_name, row_number() OVER (PARTITION BY filter_name ORDER BY id_value) AS sort_order, id_value,
       NULL::DATE AS date_value
FROM (SELECT 'store' AS filter_name, store_id AS id_value FROM pairs UNION SELECT 'dept', dept_id FROM pairs)
UNION ALL SELECT 'min_date', 1, NULL, min(dt) FROM dept_sales
UNION ALL SELECT 'max_date', 1, NULL, max(dt) FROM dept_sales
