-- The residential records of the chosen files, with numbers and dates read.
-- uses: file_records as text_rows, typed_rows, measured_rows
SELECT * FROM measured_rows
