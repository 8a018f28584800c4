SELECT loaded_at, key_name, key_value, count(*) AS estimated_rows,
       (sum(estimated_rows) OVER (PARTITION BY loaded_at, key_name))::BIGINT AS total_rows
FROM dept_sales UNPIVOT (key_value FOR key_name IN (store_id, dept_id))
GROUP BY loaded_at, key_name, key_value
QUALIFY estimated_rows >= 0.02 * total_rows
