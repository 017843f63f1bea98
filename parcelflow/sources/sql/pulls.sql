-- Every row of both record tables, with numbers and dates read.
-- uses: stored_records as text_rows, typed_rows
SELECT * FROM typed_rows
