-- The residential rows of both record tables.
-- uses: pulls, measured_rows
SELECT * FROM measured_rows
