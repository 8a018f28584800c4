-- The checked measures and validity of the versions with a non-null key.
-- uses: fact_versions
SELECT * EXCLUDE (store_type, isholiday, has_key) FROM fact_versions WHERE has_key
