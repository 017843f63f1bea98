-- uses: datasets, residential, quality_flags
SELECT *
FROM (
    SELECT dataset, count(CASE WHEN COLUMNS('_flag$') THEN 1 END)
    FROM datasets LEFT JOIN quality_flags USING (dataset)
    GROUP BY dataset
) UNPIVOT (flagged_rows FOR flag_name IN (COLUMNS('_flag$')))
