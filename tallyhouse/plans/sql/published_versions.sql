-- The versions as reporting tools see them.
-- uses: fact_versions
SELECT * EXCLUDE (store_type, isholiday, has_key, valid_from, valid_to),
       valid_from AS insert_dts, valid_from AS update_dts, valid_from AS vrsn_start_date,
       coalesce(valid_to, TIMESTAMP '9999-12-31') AS vrsn_end_date
FROM fact_versions
