-- The rows and nulls of every field column among each dataset's residential rows of a month.
-- uses: field_cells
SELECT dataset, file_month, column_name, count(row_id) AS row_count, count(row_id) - count(cell) AS null_count
FROM field_cells
GROUP BY ALL
