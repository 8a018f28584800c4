SELECT strftime(dt, '%Y%m%d')::BIGINT AS date_id, dt AS date, arg_max(isholiday, loaded_at) AS isholiday,
       min(loaded_at) AS insert_date, max(loaded_at) AS update_date
FROM (SELECT dt, loaded_at, bool_or(isholiday) AS isholiday FROM dept_sales WHERE dt IS NOT NULL GROUP BY ALL)
GROUP BY dt
