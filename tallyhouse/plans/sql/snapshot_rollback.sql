-- uses: loaded_rows as source_rows, keyed_versions
SELECT store_id, dept_id, date_id, valid_from, valid_to AS old_valid_to, store_weekly_sales,
       CASE WHEN valid_from > TIMESTAMP '2023-11-06 06:00:00' THEN 'removed' ELSE 'reopened' END AS action
FROM keyed_versions
WHERE coalesce(valid_to, valid_from) > TIMESTAMP '2023-11-06 06:00:00'
