-- The raw loads, followed by the accepted uploads that are later than all of them.
-- uses: loaded_rows, accepted_rows
SELECT * FROM loaded_rows WHERE loaded_at IN (SELECT loaded_at FROM dept_sales)
UNION ALL BY NAME
SELECT * FROM accepted_rows WHERE loaded_at > (SELECT coalesce(max(loaded_at), '-infinity') FROM dept_sales)
