-- The residential rows of typed_rows, with their two price ratios and a comparable address.
SELECT
    *,
    nullif(CASE WHEN original_list_price = 0 THEN close_price * 'inf'::DOUBLE
                ELSE close_price / original_list_price END, 'nan'::DOUBLE) AS price_ratio,
    nullif(CASE WHEN living_area = 0 THEN close_price * 'inf'::DOUBLE
                ELSE close_price / living_area END, 'nan'::DOUBLE) AS price_per_sqft,
    trim(regexp_replace(lower(unparsed_address), '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS address
FROM typed_rows
WHERE property_type = 'Residential'
