-- For every load time, the amount that each key had by then.
-- uses: keyed_sales
SELECT as_of, store_id, dept_id, dt, date_trunc('month', dt)::DATE AS sales_month, weekly_sales
FROM (SELECT DISTINCT loaded_at AS as_of FROM dept_sales) JOIN keyed_sales ON loaded_at <= as_of
QUALIFY row_number() OVER (
    PARTITION BY as_of, store_id, dept_id, dt ORDER BY loaded_at DESC, weekly_sales DESC NULLS LAST
) = 1
