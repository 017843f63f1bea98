-- uses: file_records
SELECT
    line_id, file_month, listing_key, latitude, longitude, unparsed_address, property_type, living_area,
    field['ListPrice'] AS list_price, field['ListOfficeName'] AS list_office_name,
    field['MlsStatus'] AS mls_status, purchase_contract_date, listing_contract_date,
    field['Latitude.1'] AS latitude_1, field['ListPrice.1'] AS list_price_1, postal_code,
    field['UnparsedAddress.1'] AS unparsed_address_1
FROM file_records
WHERE feed = 'listing' AND property_type = 'Residential'
