-- uses: loaded_rows as source_rows, keyed_versions
WITH measures AS (
    FROM keyed_versions UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        store_size, store_weekly_sales, fuel_price, temperature, unemployment, cpi,
        markdown1, markdown2, markdown3, markdown4, markdown5
    ))
)
SELECT store_id, dept_id, date_id, later.valid_from AS changed_at, column_name,
       earlier.value AS old_value, later.value AS new_value
FROM measures earlier JOIN measures later USING (store_id, dept_id, date_id, column_name)
WHERE earlier.valid_to = later.valid_from AND earlier.value IS DISTINCT FROM later.value
