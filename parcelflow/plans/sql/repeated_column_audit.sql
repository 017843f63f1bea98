-- uses: field_cells
SELECT
    a.column_name,
    count(a.row_id) FILTER (a.cell IS NOT DISTINCT FROM b.cell) AS equal_rows,
    count(a.cell) FILTER (b.cell IS NULL) AS only_first,
    count(b.cell) FILTER (a.cell IS NULL) AS only_second,
    count(*) FILTER (a.cell <> b.cell) AS different_rows
FROM field_cells a
JOIN field_cells b ON b.row_id IS NOT DISTINCT FROM a.row_id AND b.column_name = a.column_name || '_1'
WHERE a.dataset = 'listings' AND b.dataset = 'listings'
GROUP BY ALL
