-- The columns that are read from each chosen file, with repeated names numbered.
-- uses: monthly_file_manifest
WITH headers AS (
    SELECT m.*, string_split(header_line, ',') AS names
    FROM monthly_file_manifest m JOIN monthly_files USING (file_id)
    WHERE is_chosen
), named AS (
    SELECT *, generate_subscripts(names, 1) AS place, unnest(names) AS name FROM headers
)
SELECT
    file_id, feed, file_month, place,
    concat(name, '.' || nullif(row_number() OVER (PARTITION BY file_id, name ORDER BY place) - 1, 0)) AS column_name
FROM named
WHERE place <= len(names) - CASE WHEN is_filled THEN 2 ELSE 0 END
