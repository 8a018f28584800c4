-- The typed lines of the uploads that have no bad line, as loads.
-- uses: landed_rows
SELECT *, uploaded_at AS loaded_at FROM landed_rows QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY uploaded_at)
