-- uses: placed_pulls
WITH homes AS (
    SELECT postal_code, address, {'filled_from': 'address', 'latitude': median(latitude),
           'longitude': median(longitude), 'donor_count': count(*)} AS centre
    FROM placed_pulls WHERE is_plausible GROUP BY postal_code, address
), codes AS (
    SELECT postal_code, {'filled_from': 'postal_code', 'latitude': median(latitude),
           'longitude': median(longitude), 'donor_count': count(*)} AS centre
    FROM placed_pulls WHERE is_plausible GROUP BY postal_code
)
SELECT row_id, unnest(coalesce(
    homes.centre, codes.centre, {'filled_from': 'none', 'latitude': NULL, 'longitude': NULL, 'donor_count': 0}
))
FROM placed_pulls LEFT JOIN homes USING (postal_code, address) LEFT JOIN codes USING (postal_code)
WHERE dataset = 'sold' AND property_type = 'Residential' AND NOT is_plausible
