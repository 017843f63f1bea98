-- Every row of both record tables with its comparable address, and whether its position is plausible.
-- uses: pulls
SELECT
    dataset, row_id, listing_key, property_type, latitude, longitude,
    nullif(postal_code, '') AS postal_code,
    nullif(trim(regexp_replace(lower(unparsed_address), '[\s\v\x{85}\p{Z}]+', ' ', 'g')), '') AS address,
    (latitude > 0 AND latitude <= 90 AND longitude >= -180 AND longitude < 0) IS TRUE AS is_plausible
FROM pulls
