-- Every active listing is measured against every sale of its subtype and period.
-- uses: latest_pulls
WITH placed AS (
    SELECT * FROM latest_pulls WHERE latitude > 0 AND latitude <= 90 AND longitude >= -180 AND longitude < 0
), pairs AS (
    SELECT
        l.listing_key, s.listing_key AS sale_key, s.close_price,
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians(s.latitude - l.latitude) / 2) ^ 2
            + cos(radians(l.latitude)) * cos(radians(s.latitude)) * sin(radians(s.longitude - l.longitude) / 2) ^ 2
        ))) AS distance_m
    FROM placed l JOIN placed s USING (property_sub_type)
    WHERE l.dataset = 'listings' AND l.mls_status = 'Active' AND s.dataset = 'sold'
        AND s.listing_key <> l.listing_key
        AND l.listing_contract_date::DATE - s.close_date::DATE BETWEEN 1 AND 180
)
SELECT listing_key, row_number() OVER (PARTITION BY listing_key ORDER BY distance_m, sale_key)::INT AS comp_rank,
       sale_key, distance_m, close_price
FROM pairs
WHERE distance_m <= 3000
QUALIFY comp_rank <= 5
