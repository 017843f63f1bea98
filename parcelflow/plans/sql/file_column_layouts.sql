-- uses: file_cells
WITH filled AS (SELECT feed, column_name, count(cell) AS cells FROM file_cells GROUP BY ALL),
totals AS (SELECT feed, count(DISTINCT line_id) AS records FROM file_cells GROUP BY ALL)
SELECT
    feed, column_name, count(*) AS file_count, min(file_month) AS first_month, max(file_month) AS last_month,
    coalesce(cells, 0) AS filled_cells, coalesce(records, 0) - coalesce(cells, 0) AS null_cells
FROM file_columns LEFT JOIN filled USING (feed, column_name) LEFT JOIN totals USING (feed)
GROUP BY ALL
