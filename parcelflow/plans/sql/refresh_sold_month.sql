-- uses: fetched
SELECT file_month, count(*) AS row_count, count(DISTINCT listing_key) AS listing_keys, sum(close_price) AS volume
FROM (
    SELECT * FROM typed_rows WHERE dataset = 'sold' AND file_month <> '202605'
    UNION ALL
    SELECT * FROM fetched WHERE feed = 'sold' AND file_month = '202605'
)
WHERE property_type = 'Residential'
GROUP BY ALL
