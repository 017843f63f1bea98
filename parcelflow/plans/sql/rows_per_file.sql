-- uses: file_records
SELECT
    feed, file_month, file_name,
    count(line_id) AS records,
    count(*) FILTER (property_type = 'Residential') AS residential_records,
    sum(count(line_id)) OVER (PARTITION BY feed)::BIGINT AS feed_records
FROM monthly_file_manifest LEFT JOIN file_records USING (feed, file_month)
WHERE is_chosen
GROUP BY feed, file_month, file_name
