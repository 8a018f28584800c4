-- uses: fact_view_publish
SELECT * EXCLUDE (insert_dts, update_dts)
FROM (VALUES (TIMESTAMP '2023-10-15 00:00:00'), (TIMESTAMP '2023-11-06 06:00:00')) moments(as_of)
JOIN fact_view_publish ON vrsn_start_date <= as_of AND as_of < vrsn_end_date
WHERE store_id IS NOT NULL AND dept_id IS NOT NULL AND date_id IS NOT NULL
