-- uses: sales, unified_at
SELECT
    row_id, district_id, listing_key, price_ratio, price_per_sqft,
    year(close_date) AS close_year, month(close_date) AS close_month,
    strftime(close_date, '%Y-%m') AS close_yrmo,
    floor((epoch_us(purchase_contract_date) - epoch_us(listing_contract_date)) / 86400e6)::BIGINT
        AS listing_to_contract_days,
    floor((epoch_us(close_date) - epoch_us(purchase_contract_date)) / 86400e6)::BIGINT
        AS contract_to_close_days,
    school_district_name
FROM sales LEFT JOIN unified_at USING (longitude, latitude)
