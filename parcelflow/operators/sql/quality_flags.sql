-- The rows of measured_rows with the eleven quality flags.
SELECT
    *,
    (close_price <= 0) IS TRUE AS invalid_close_price_flag,
    (living_area <= 0) IS TRUE AS invalid_living_area_flag,
    (days_on_market < 0) IS TRUE AS invalid_dom_flag,
    (bedrooms_total < 0) IS TRUE AS invalid_bedrooms_flag,
    (bathrooms_total_integer < 0) IS TRUE AS invalid_bathrooms_flag,
    (listing_contract_date > close_date) IS TRUE AS listing_after_close_flag,
    (purchase_contract_date > close_date) IS TRUE AS purchase_after_close_flag,
    (listing_after_close_flag OR purchase_after_close_flag
        OR listing_contract_date > purchase_contract_date) IS TRUE AS negative_timeline_flag,
    latitude IS NULL OR longitude IS NULL AS missing_coords_flag,
    (latitude = 0 OR longitude = 0) IS TRUE AS zero_coords_flag,
    (longitude > 0) IS TRUE AS positive_longitude_flag
FROM measured_rows
