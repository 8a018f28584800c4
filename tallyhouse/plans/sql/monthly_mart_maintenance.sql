-- uses: sales_by_load
WITH states AS (
    SELECT store_id, sales_month, as_of, count(*) AS key_count, coalesce(sum(weekly_sales), 0) AS total_sales
    FROM sales_by_load GROUP BY ALL
), changes AS (
    SELECT * FROM states
    QUALIFY [key_count, total_sales] IS DISTINCT FROM
            lag([key_count, total_sales]) OVER (PARTITION BY store_id, sales_month ORDER BY as_of)
)
SELECT store_id, sales_month, arg_max(key_count, as_of) AS key_count, arg_max(total_sales, as_of) AS total_sales,
       min(as_of) AS insert_date, max(as_of) AS update_date
FROM changes
GROUP BY ALL
