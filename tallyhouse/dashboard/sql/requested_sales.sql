-- One row per request and key that it keeps, with the amount as of the time asked.
-- uses: keyed_sales, holiday_calendar
WITH lists AS (
    SELECT request_id, list_name,
           text IS NULL OR (json_valid(text) AND try(json(text)) = '[]') AS keeps_all,
           CASE WHEN json_valid(text) AND regexp_full_match(text, '\s*\[[-0-9,\s]*[0-9]\s*\]\s*')
                THEN try(from_json(text, '["BIGINT"]')) ELSE [] END AS ids
    FROM dashboard_requests UNPIVOT INCLUDE NULLS (text FOR list_name IN (store_ids_json, dept_ids_json))
), stores AS (
    SELECT request_id, store_id
    FROM lists JOIN (SELECT DISTINCT store_id FROM keyed_sales) ON keeps_all OR list_contains(ids, store_id)
    WHERE list_name = 'store_ids_json'
), depts AS (
    SELECT request_id, dept_id
    FROM lists JOIN (SELECT DISTINCT dept_id FROM keyed_sales) ON keeps_all OR list_contains(ids, dept_id)
    WHERE list_name = 'dept_ids_json'
)
SELECT request_id, store_id, dept_id, dt, weekly_sales
FROM dashboard_requests
JOIN stores USING (request_id)
JOIN keyed_sales USING (store_id)
JOIN depts USING (request_id, dept_id)
JOIN holiday_calendar USING (dt)
WHERE loaded_at <= requested_at AND dt BETWEEN date_start AND date_end
  AND CASE holiday_filter WHEN 'Holiday Only' THEN holiday_calendar.isholiday
                          WHEN 'Non-Holiday Only' THEN NOT holiday_calendar.isholiday ELSE true END
QUALIFY row_number() OVER (
    PARTITION BY request_id, store_id, dept_id, dt ORDER BY loaded_at DESC, weekly_sales DESC NULLS LAST
) = 1
