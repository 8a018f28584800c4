-- uses: latest_facts
SELECT * REPLACE (
           CASE WHEN store_size >= 1 THEN store_size END AS store_size,
           coalesce(nullif(upper(trim(store_type, ' ')), ''), 'UNKNOWN') AS store_type,
           coalesce(store_weekly_sales, 0) AS store_weekly_sales,
           coalesce(markdown1, 0) AS markdown1, coalesce(markdown2, 0) AS markdown2,
           coalesce(markdown3, 0) AS markdown3, coalesce(markdown4, 0) AS markdown4,
           coalesce(markdown5, 0) AS markdown5
       ),
       6 - list_count([store_weekly_sales, markdown1, markdown2, markdown3, markdown4, markdown5]) AS zero_filled
FROM latest_facts
