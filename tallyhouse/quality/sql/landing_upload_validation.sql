-- uses: landed_rows
WITH counts AS (
    SELECT uploaded_at, file_name, count(DISTINCT folder) AS file_count, count(is_bad) AS data_lines,
           count(*) FILTER (is_bad) AS bad_lines
    FROM (SELECT DISTINCT uploaded_at, unnest(['stores.csv', 'department.csv', 'fact.csv']) AS file_name
          FROM landing_lines)
    LEFT JOIN landing_lines USING (uploaded_at, file_name)
    LEFT JOIN landed_rows USING (uploaded_at, file_name, folder, line_no)
    GROUP BY ALL
)
SELECT *, sum(bad_lines) OVER (PARTITION BY uploaded_at) = 0 AS upload_accepted FROM counts
