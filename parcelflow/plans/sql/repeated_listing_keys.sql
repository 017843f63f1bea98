-- uses: stored_records
WITH versions AS (
    SELECT dataset, listing_key, count(*) AS distinct_versions
    FROM (SELECT DISTINCT * EXCLUDE (row_id, file_month, loaded_at) FROM stored_records)
    GROUP BY ALL
)
SELECT
    dataset, listing_key, count(*) AS row_count, distinct_versions,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    last(row_id ORDER BY loaded_at, row_id) AS latest_row_id
FROM stored_records JOIN versions USING (dataset, listing_key)
GROUP BY ALL
HAVING count(*) > 1
