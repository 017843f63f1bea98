-- uses: pulls
WITH moments AS (
    SELECT listing_key, loaded_at, mls_status, list_price
    FROM pulls
    WHERE dataset = 'listings' AND listing_key IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY listing_key, loaded_at)
), changes AS (
    SELECT * FROM moments
    WINDOW life AS (PARTITION BY listing_key ORDER BY loaded_at)
    QUALIFY row_number() OVER life = 1
        OR mls_status IS DISTINCT FROM lag(mls_status) OVER life
        OR list_price IS DISTINCT FROM lag(list_price) OVER life
)
SELECT
    listing_key, (row_number() OVER life)::INT AS version_no, mls_status, list_price,
    loaded_at AS valid_from, lead(loaded_at) OVER life AS valid_to,
    (list_price < lag(list_price) OVER life) IS TRUE AS is_price_cut
FROM changes
WINDOW life AS (PARTITION BY listing_key ORDER BY loaded_at)
