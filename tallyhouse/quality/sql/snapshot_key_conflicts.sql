-- uses: keyed_sales
WITH sales AS (
    SELECT loaded_at, store_id, dept_id, dt, count(*) AS sales_rows, count(DISTINCT [weekly_sales]) AS sales_values
    FROM keyed_sales GROUP BY ALL
), economics AS (
    SELECT loaded_at, store_id, dt, count(*) AS economics_matches,
           count(DISTINCT [temperature, fuel_price, cpi, unemployment,
                           markdown1, markdown2, markdown3, markdown4, markdown5]) AS economics_values
    FROM store_economics GROUP BY ALL
), stores AS (
    SELECT loaded_at, store_id, count(*) AS store_matches, count(DISTINCT [store_size]) AS store_values
    FROM store_master GROUP BY ALL
)
SELECT loaded_at, concat_ws('-', store_id, dept_id, strftime(dt, '%Y%m%d')) AS snapshot_key, sales_rows,
       coalesce(economics_matches, 0) AS economics_rows, coalesce(store_matches, 0) AS store_rows,
       sales_rows * coalesce(economics_matches, 1) * coalesce(store_matches, 1) AS joined_rows,
       greatest(sales_values, economics_values, store_values) > 1 AS values_differ
FROM sales LEFT JOIN economics USING (loaded_at, store_id, dt) LEFT JOIN stores USING (loaded_at, store_id)
WHERE joined_rows > 1
