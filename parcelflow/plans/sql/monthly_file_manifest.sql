WITH described AS (
    SELECT
        file_id, file_name,
        nullif(lower(regexp_extract(file_name, '^(Listing|Sold)[^/]*\.csv$', 1)), '') AS feed,
        nullif(right(regexp_replace(file_name, '\D', '', 'g'), 6), '') AS file_month,
        contains(file_name, '_filled') AS is_filled
    FROM monthly_files
), chosen AS (
    SELECT first(file_id ORDER BY is_filled, file_name) AS file_id,
           row_number() OVER (PARTITION BY feed ORDER BY file_month)::INT AS load_order
    FROM described
    WHERE feed IS NOT NULL AND file_month BETWEEN '202401' AND '202605'
    GROUP BY feed, file_month
)
SELECT described.*, load_order IS NOT NULL AS is_chosen, load_order
FROM described LEFT JOIN chosen USING (file_id)
