-- uses: pulls
SELECT
    listing_key, row_id, loaded_at, mls_status, list_price,
    count(*) OVER (PARTITION BY listing_key) AS rows_seen,
    max(list_price) OVER (PARTITION BY listing_key) AS highest_list_price,
    (list_price < highest_list_price) IS TRUE AS is_reduced
FROM pulls
WHERE dataset = 'listings' AND listing_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY loaded_at DESC, row_id DESC) = 1
