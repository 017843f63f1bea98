-- One row per record of a chosen file and column of that file.
-- uses: file_columns
WITH split AS (
    SELECT line_id, file_id, regexp_extract_all(',' || csv_line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS cells
    FROM monthly_file_rows
    WHERE csv_line <> ''
), placed AS (
    SELECT line_id, generate_subscripts(cells, 1) AS place, unnest(cells) AS written FROM split
), unquoted AS (
    SELECT line_id, place,
           CASE WHEN written LIKE '"%"' THEN replace(written[2:-2], '""', '"') ELSE written END AS cell
    FROM placed
), filled AS (
    SELECT * FROM unquoted
    WHERE cell NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
                       '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
)
SELECT line_id, feed, file_month, column_name, cell
FROM split JOIN file_columns USING (file_id) LEFT JOIN filled USING (line_id, place)
