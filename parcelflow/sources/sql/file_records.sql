-- One row per record of a chosen file, with its cells as a map and the computed-on ones as columns.
-- uses: file_cells
SELECT
    *,
    field['ListingKey'] AS listing_key,
    field['PropertyType'] AS property_type,
    field['UnparsedAddress'] AS unparsed_address,
    field['PostalCode'] AS postal_code,
    field['ListingContractDate'] AS listing_contract_date,
    field['PurchaseContractDate'] AS purchase_contract_date,
    field['CloseDate'] AS close_date,
    field['OriginalListPrice'] AS original_list_price,
    field['ClosePrice'] AS close_price,
    field['LivingArea'] AS living_area,
    field['DaysOnMarket'] AS days_on_market,
    field['BedroomsTotal'] AS bedrooms_total,
    field['BathroomsTotalInteger'] AS bathrooms_total_integer,
    field['Latitude'] AS latitude,
    field['Longitude'] AS longitude
FROM (
    SELECT line_id, feed, file_month, map_from_entries(list((column_name, cell))) AS field
    FROM file_cells
    GROUP BY ALL
)
