-- uses: silver_fact_build, observed_facts, sales_by_load
WITH layers(layer, loaded_at, amount) AS (
    SELECT 'raw', loaded_at, weekly_sales FROM dept_sales
    UNION ALL SELECT 'joined', insert_dts, store_weekly_sales FROM silver_fact_build
    UNION ALL SELECT if(has_key, 'merged', 'null_key'), loaded_at, store_weekly_sales FROM observed_facts
    UNION ALL SELECT 'active', as_of, weekly_sales FROM sales_by_load
)
SELECT loaded_at, coalesce(COLUMNS(* EXCLUDE (loaded_at)), 0)
FROM (
    PIVOT layers ON layer IN ('raw', 'joined', 'null_key', 'merged', 'active')
    USING count(*) AS "rows", sum(amount) AS sales GROUP BY loaded_at
)
