SELECT uploaded_at, folder, file_name, sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
       md5(string_agg(line_text || chr(10), '' ORDER BY line_no)) AS md5_hex,
       count(*) AS line_count, count(*) FILTER (line_no <> 1 AND line_text <> '') AS data_lines
FROM landing_lines
GROUP BY ALL
