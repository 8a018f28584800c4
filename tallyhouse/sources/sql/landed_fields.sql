-- One row per data line and column of its file, with the field's text and its value as a number or date.
WITH layouts(file_name, position, column_name, kind) AS (
    VALUES ('stores.csv', 1, 'store_id', 'bigint'), ('stores.csv', 2, 'store_type', 'text'),
           ('stores.csv', 3, 'store_size', 'bigint'),
           ('department.csv', 1, 'store_id', 'bigint'), ('department.csv', 2, 'dept_id', 'bigint'),
           ('department.csv', 3, 'dt', 'date'), ('department.csv', 4, 'weekly_sales', '18,2'),
           ('department.csv', 5, 'isholiday', 'flag'),
           ('fact.csv', 1, 'store_id', 'bigint'), ('fact.csv', 2, 'dt', 'date'),
           ('fact.csv', 3, 'temperature', '10,2'), ('fact.csv', 4, 'fuel_price', '10,3'),
           ('fact.csv', 5, 'markdown1', '10,2'), ('fact.csv', 6, 'markdown2', '10,2'),
           ('fact.csv', 7, 'markdown3', '10,2'), ('fact.csv', 8, 'markdown4', '10,2'),
           ('fact.csv', 9, 'markdown5', '10,2'), ('fact.csv', 10, 'cpi', '12,6'),
           ('fact.csv', 11, 'unemployment', '10,3'), ('fact.csv', 12, 'isholiday', 'flag')
), split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM landing_lines
    WHERE line_no <> 1 AND line_text <> ''
), texts AS (
    SELECT * EXCLUDE (fields),
           CASE WHEN fields[position] LIKE '"%"' THEN replace(fields[position][2:-2], '""', '"')
                ELSE fields[position] END AS raw_value,
           CASE WHEN raw_value NOT IN ('', 'NULL', 'null', 'NA') THEN raw_value END AS text,
           kind NOT IN ('text', 'date', 'flag') AS is_numeric,
           CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN trim(text) END AS digits
    FROM split JOIN layouts USING (file_name)
)
SELECT *,
       CASE kind WHEN 'bigint' THEN try_cast(try_cast(digits AS DECIMAL(38, 0)) AS BIGINT)
                 WHEN '18,2' THEN try_cast(digits AS DECIMAL(18, 2))
                 WHEN '10,2' THEN try_cast(digits AS DECIMAL(10, 2))
                 WHEN '10,3' THEN try_cast(digits AS DECIMAL(10, 3))
                 WHEN '12,6' THEN try_cast(digits AS DECIMAL(12, 6)) END AS number,
       CASE WHEN kind = 'date' AND regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND text NOT LIKE '%0000'
            THEN try_strptime(text, '%m/%d/%Y')::DATE END AS day,
       is_numeric AND text IS NOT NULL AND number IS NULL AS fails
FROM texts
