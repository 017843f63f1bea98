-- Every field of every residential row. A dataset without such rows gives one with a null row_id.
SELECT dataset, row_id, file_month, column_name, cell
FROM (SELECT * FROM (SELECT 'sold' AS dataset) LEFT JOIN sold_records ON property_type = 'Residential')
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_id, file_month, loaded_at))))
UNION ALL
SELECT dataset, row_id, file_month, column_name, cell
FROM (SELECT * FROM (SELECT 'listings' AS dataset) LEFT JOIN listing_records ON property_type = 'Residential')
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataset, row_id, file_month, loaded_at))))
