-- uses: stored_records
SELECT
    dataset, property_type, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS row_pct,
    (property_type = 'Residential') IS TRUE AS is_kept
FROM stored_records
GROUP BY dataset, property_type
