-- uses: datasets, residential
WITH as_text AS (
    SELECT dataset, count(row_id) - count(COLUMNS('_date$'))
    FROM datasets LEFT JOIN (SELECT * FROM text_rows WHERE property_type = 'Residential') USING (dataset)
    GROUP BY dataset
), as_dates AS (
    SELECT dataset, count(row_id) - count(COLUMNS('_date$'))
    FROM datasets LEFT JOIN residential USING (dataset)
    GROUP BY dataset
)
SELECT dataset, field_name, nulls_before, nulls_after - nulls_before AS failures, nulls_after
FROM (SELECT * FROM as_text UNPIVOT (nulls_before FOR field_name IN (COLUMNS('_date$'))))
JOIN (SELECT * FROM as_dates UNPIVOT (nulls_after FOR field_name IN (COLUMNS('_date$'))))
    USING (dataset, field_name)
